"""Default report dates and filters. Each can be overridden per call or on the command line."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from funnelworks.periods import Period

TIME_ZONE = "America/Mexico_City"

# Default reporting date. The CLI passes the current date instead.
TODAY = date(2026, 12, 28)

# Paid-media reports.
HISTORY_START = date(2024, 1, 1)
COHORT_START = date(2025, 1, 1)
BENCHMARK_PERIOD = Period(date(2026, 1, 1), date(2026, 8, 31))
PLATFORM_COHORT_PERIOD = Period(date(2026, 8, 24), date(2026, 9, 4))
INCIDENT = Period(date(2026, 11, 17), date(2026, 11, 19))

# Lead quality reports and alerts.
QUALITY_DAYS = 90
ALERT_REPLAY_START = date(2026, 8, 1)
PROPENSITY_SCORING_START = date(2026, 10, 1)

# Leads can arrive or qualify up to this many days late, so more recent metrics are provisional.
PROVISIONAL_DAYS = 3

# Channel-specific reports.
CHANNEL_TOKEN = "chatbot"
CHANNEL_PLATFORM = "Chatbot"
CHANNEL_SUB_SOURCE = "WEB Paid"
CHANNEL_CAMPAIGN = "Chatbot_Captacion_Pais"
CHANNEL_LAUNCH = date(2026, 9, 7)
CHANNEL_COSTS_START = date(2026, 9, 8)
CHANNEL_CONNECTOR_START = date(2026, 9, 9)

# Regional spend audit. Two platforms were exported a day later than the others.
AUDIT_PERIOD = Period(date(2026, 1, 1), date(2026, 9, 22))
AUDIT_CUTOFFS = {"Google": date(2026, 9, 23), "Bing": date(2026, 9, 23)}
AUDIT_FULL_MONTH = Period.month(2026, 8)
AUDIT_OPEN_MONTH = Period(date(2026, 9, 1), date(2026, 9, 22))
AUDIT_PIVOT_PERIOD = Period(date(2026, 5, 1), date(2026, 9, 22))
AUDIT_PLATFORMS = ("Google", "Bing", "TikTok")
AUDIT_TOLERANCE = 0.005
HOME_COUNTRY = "Mexico"
SECOND_COUNTRY = "Colombia"


@dataclass(frozen=True)
class Experiment:
    """Experiment configuration: the campaign per arm, the reporting start date and, if later, the launch date."""

    arms: Mapping[str, str]
    start: date
    launch: date | None = None
    learning_days: int = 7


EXPERIMENT = Experiment(
    arms={"DP": "FB_Sitio_Ensayo_DP", "SEG": "FB_Sitio_Ensayo_SEG"},
    start=date(2026, 12, 1),
    launch=date(2026, 12, 2),
)
