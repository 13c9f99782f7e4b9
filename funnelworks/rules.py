"""Business constants and rule tables. Ordered tables use the first matching rule."""

from dataclasses import dataclass

# Lead source codes (``leads.fuente_id``).
NO_SOURCE = 0
WEB = 3
VALUATION = 7
SALES_TEAM = 35
BROKERS = 39
LISTINGS = 46
LEAD_FORMS = 47
MARKETING_SOURCES = (WEB, VALUATION, LEAD_FORMS)
REPORTED_SOURCES = (*MARKETING_SOURCES, SALES_TEAM, BROKERS, LISTINGS)

# Campaign dictionary join keys: the campaign tag for leads, the platform's campaign name for spend.
LEAD_JOIN_KEY = "campana_mercadeo_original"
SPEND_JOIN_KEY = "mkt_campaign_name"
DICTIONARY_LABELS = (
    SPEND_JOIN_KEY,
    "mkt_channel_big",
    "mkt_channel_medium",
    "mkt_platform",
    "mkt_media",
)

# Placeholders shown where a label is missing.
OTHER = "Otros"
NO_CAMPAIGN = "(sin campaña)"
NO_AD = "(sin anuncio)"
NO_PLATFORM = "Sin plataforma"
NO_SUB_CHANNEL = "Sin sub-fuente"
NO_SUB_SOURCE = "(sin sub-fuente)"

# Values with a fixed meaning in the source systems. Each system spells the country differently.
EMPTY_CAMPAIGN_TAGS = ("", "xxxxx")
PLACEHOLDER_PHONE = "0000000000"
CLOSED_STATUS = "Cierre - Comprado"
ASSIGNMENT_COUNTRY = "mexico"
DEAL_COUNTRY = "México"

# Tokens in lower-cased campaign names.
BRAND_TOKEN = "brand"
VALUATION_TOKEN = "valuador"
REACTIVATION_TOKEN = "reinteresados"
ORGANIC_TOKENS = ("-org-", "organic")
LEAD_FORM_TOKENS = ("leadads", "leadform", "-lfr-", "messenger")

# Identifiers for internal test leads and organic referrals.
TEST_LEAD_IDS = (500000000001, 500000000002)
TEST_EMAIL_TOKEN = "@prueba"
ORGANIC_REFERRER = "chatbot.example"

# Ad platforms: canonical spellings, those on the cohort dashboard, and those whose regional rows
# split clicks between areas instead of copying them.
CANONICAL_PLATFORM_NAMES = ("Google", "Facebook", "Bing", "TikTok", "ChatBot")
DASHBOARD_PLATFORMS = ("Google", "Facebook", "Bing")
ADDITIVE_PLATFORMS = ("Facebook",)
DASHBOARD_SOURCES = {WEB: "WEB", VALUATION: "EI", LEAD_FORMS: "LF", NO_SOURCE: OTHER}

# Source implied by the dictionary's main channel. The cohort report maps brand and listings to NO_SOURCE.
SOURCE_BY_CHANNEL = {
    "WEB": WEB,
    "Estudio Inmueble": VALUATION,
    "Lead Forms": LEAD_FORMS,
}
COHORT_SOURCE_BY_CHANNEL = {
    **SOURCE_BY_CHANNEL,
    "Brand": NO_SOURCE,
    "Propiedades": NO_SOURCE,
}

# Default sub-source for leads with no campaign.
SUB_SOURCE_BY_SOURCE = {
    WEB: "WEB Direct",
    VALUATION: "Estudio Inmueble Direct",
    LEAD_FORMS: "Lead Forms Paid",
}

# Business segments for leads. Brand and listings campaigns each have their own segment.
REACTIVATED_SEGMENT = "Marketing Loop"
STANDALONE_CHANNELS = ("Brand", "Propiedades")
PAID_SEGMENT_BY_SOURCE = {WEB: "WEB Paid", VALUATION: "Valuador Paid"}
SEGMENT_BY_SOURCE = {
    WEB: "WEB Direct",
    VALUATION: "Valuador Direct",
    SALES_TEAM: "Comercial",
    BROKERS: "Brokers",
    LISTINGS: "Propiedades",
    LEAD_FORMS: "Lead Forms",
}

# Business segments for spend, in order of precedence: dictionary channel, acquisition channel,
# then a regex match on the lower-cased campaign name.
SPEND_SEGMENT_BY_CHANNEL = {
    "WEB": "WEB Paid",
    "Estudio Inmueble": "Valuador Paid",
    "Brand": "Brand",
    "Lead Forms": "Lead Forms",
    "Propiedades": "Propiedades",
}
SPEND_SEGMENT_BY_ACQUISITION = {
    "Valuador": "Valuador Paid",
    "Lead Form": "Lead Forms",
    "Web": "WEB Paid",
}
SPEND_SEGMENT_BY_PATTERN = {
    r"valuador|vld|(^|[_-])vl([_-]|\z)": "Valuador Paid",
    r"lead ?ads|lead ?form|lfr": "Lead Forms",
    r"sitio|_sem_|performance_max|conversion|youtube|^cv-": "WEB Paid",
}


@dataclass(frozen=True)
class ChannelRule:
    """A campaign belongs to ``channel`` if its lower-cased name has one of the tokens or prefixes."""

    channel: str
    tokens: tuple[str, ...]
    prefixes: tuple[str, ...] = ()


# Channel rules covering both campaign naming schemes.
CHANNEL_RULES = (
    ChannelRule("Meta", ("-mta-",), prefixes=("fb_",)),
    ChannelRule("TikTok", ("tiktok", "-tka-")),
    ChannelRule("Google Demand Gen", ("gdg",)),
    ChannelRule("Google P Max", ("performance_max", "gpm")),
    ChannelRule("Google Search", ("gsr", "sem", "-gga-"), prefixes=("bing_",)),
)

# Channel rules for the legacy naming scheme only, as case-sensitive LIKE patterns.
LEGACY_CHANNEL_BY_PATTERN = {
    "FB_%": "Meta",
    "%gdg%": "Google Demand Gen",
    "%performance_max%": "Google P Max",
    "%sem%": "Google Search",
    "bing_%": "Google Search",
}
LEGACY_CHANNELS = tuple(dict.fromkeys(LEGACY_CHANNEL_BY_PATTERN.values()))
LEGACY_LEAD_FORM_PATTERN = "FB_%LeadAds%"


@dataclass(frozen=True)
class CostBands:
    """Thresholds in dollars per qualified lead: below ``low`` is a success, and up to ``high`` is as expected."""

    low: float
    high: float
    min_qualified: int = 5


BENCHMARK_BANDS = CostBands(51, 71)
EXPERIMENT_BANDS = CostBands(72, 91)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for missing-price alerts. Rates and shares are percentages."""

    recent_days: int = 7
    baseline_days: int = 21
    channel_min_leads: int = 50
    channel_min_rise: float = 5
    ad_min_leads: int = 10
    ad_min_rate: float = 40
    ad_min_rise: float = 20
    ad_min_share: float = 5
    ad_max_share: float = 90
    ad_min_share_gain: float = 4
    ad_min_contribution: float = 10
    established_ad_leads: int = 5

    @property
    def history_days(self) -> int:
        """Total lookback window for a single run, in days."""
        return self.recent_days + self.baseline_days


ALERT_THRESHOLDS = AlertThresholds()
