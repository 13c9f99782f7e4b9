"""Generate a small, deliberately dirty test dataset. All values, including contact details, are synthetic.

Values are sampled from short lists, so duplicate keys, ordering ties and rounding midpoints occur
far more often than in production tables. Every nullable column includes some nulls.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.tables import Row, sheet_cells, filler_dictionary_rows

TODAY = date(2026, 12, 28)

CAMPAIGNS = [
    *["FB_Sitio_Ensayo_DP", "FB_Sitio_Ensayo_SEG", "g_sem_casa"] * 4,
    *[
        "Chatbot_Captacion_Pais",
        "CHATBOT_otoño",
        "FB_Forma_LeadAds_1",
        "FBLeadAds",
        "FBx",
        "fb_sitio",
        "FB",
    ],
    *[
        "g_gdg_1",
        "performance_max_1",
        "bingo",
        "bing_1",
        "semilla",
        "x-gsr-Brand",
        "cv-tka-1",
        "cv-mta-lfr-1",
    ],
    *[
        "FB_Valuador",
        "a_vl",
        "cv-org-sem",
        "fb_Reinteresados",
        'g_sem,"raro"\\',
        " g_sem_casa",
        "",
        "xxxxx",
    ],
]
PLATFORMS = ["Facebook", "Google", "Google", "Bing", "TikTok", "Chatbot", "google", ""]
CHANNELS = [
    "WEB",
    "WEB",
    "Estudio Inmueble",
    "Lead Forms",
    "Brand",
    "Propiedades",
    "web",
    "",
]
ADS = [
    "reel",
    "reel",
    "foto",
    " foto\N{NO-BREAK SPACE}",
    "Foto",
    "piñata 🏠",
    'a,"b"\r\nc\\',
    "\t",
    "",
]
AMOUNTS = [
    0.0,
    0.005,
    0.1,
    0.2,
    -0.3,
    1.005,
    2.675,
    -2.675,
    19.5,
    20.0,
    50.0,
    100.0,
    1234.567891,
    0.123456789,
]
COUNTS = [0.0, 0.5, 1.0, 2.5, 10.0, 200.0, 201.0]

# Dates on and adjacent to the reporting period boundaries.
BOUNDARY_DATES = [date.fromisoformat(day) for day in """
        2023-12-31 2024-01-01 2024-12-31 2025-01-01 2025-12-31 2026-01-01 2026-05-01 2026-06-03 2026-06-04
        2026-07-31 2026-08-01 2026-08-23 2026-08-24 2026-08-31 2026-09-01 2026-09-04 2026-09-05 2026-09-07
        2026-09-08 2026-09-09 2026-09-22 2026-09-23 2026-09-24 2026-09-28 2026-09-29 2026-11-10 2026-11-17
        2026-11-19 2026-11-30 2026-12-01 2026-12-09 2026-12-27 2026-12-28 2026-12-29
    """.split()]


class DirtyDataGenerator:
    """Generate all raw tables deterministically from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[Row]]:
        """Return generated rows for every raw table, keyed by table name."""
        return {
            "leads": self.rows(self.lead, 3000),
            "deals": self.rows(self.deal, 1800),
            "assignments": self.rows(self.assignment, 900),
            "stage_log": self.rows(self.status, 1500),
            "campaign_dict": self.rows(self.dictionary_row, 30)
            + filler_dictionary_rows(),
            "ad_spend": self.rows(self.spend, 900),
            "regional_spend": self.rows(self.regional, 2500),
            "platform_totals": self.rows(self.control, 25),
            "manual_loads": self.rows(self.load, 150),
            "api_pages": [self.page(page_id) for page_id in range(80)],
            "spend_sheets": [self.sheet(export_id) for export_id in range(40)],
            "plan_grid": self.workbook(),
        }

    def rows(self, row_factory, count: int) -> list[Row]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.sample(rows, count // 10)

    def one(self, *choices: object, null: float = 0.06) -> object:
        return None if self.random.random() < null else self.random.choice(choices)

    def nid(self) -> int | None:
        return self.one(
            500000000000 + self.random.randrange(1500),
            500000000000 + self.random.randrange(300),
        )

    def day(self, null: float = 0.04) -> date | None:
        recent_date = TODAY - timedelta(days=self.random.randrange(40))
        return self.one(recent_date, self.random.choice(BOUNDARY_DATES), null=null)

    def moment(self, null: float = 0.04) -> datetime | None:
        day = self.day(null)
        return day and datetime.combine(
            day, self.one(time.min, time(12), time.max, null=0)
        )

    def lead(self) -> Row:
        milestones = (
            "primer_calificacion",
            "a_pricing",
            "primer_asignacion",
            "cita_agendada",
            "cierre",
        )
        phone = f"+999{self.random.randrange(2500)}"
        return {
            "nid": self.nid(),
            "fecha_creacion": self.moment(),
            "fuente_id": self.one(3, 3, 3, 3, 7, 47, 35, 39, 46, 20),
            "campana_mercadeo": self.one(*CAMPAIGNS),
            "utm_source": self.one("google", "ChatBot.example", "chatbot.example ", ""),
            "correo": self.one(
                f"+999{self.random.randrange(2500)}",
                f"{phone}@PRUEBA.example",
                "",
                null=0.6,
            ),
            "telefono": self.one(phone, phone, "0000000000", ""),
            "zona_activa": self.one(0, 1, 1),
            **{f"fecha_{milestone}": self.moment(null=0.6) for milestone in milestones},
        }

    def deal(self) -> Row:
        ad = self.one(*ADS)
        return {
            "nid": self.nid(),
            "ask_price": self.one(0.0, 1e6, null=0.95 if ad == "reel" else 0.1),
            "utm_content": ad,
            "utm_campaign": self.one("x_reinteresados", "Reinteresados", "a", "b", "c"),
            "country": self.one(
                "México",
                "México",
                "Mexico",
                "Me\N{COMBINING ACUTE ACCENT}xico",
                "Colombia",
            ),
        }

    def assignment(self) -> Row:
        return {
            "nid": self.nid(),
            "dia": self.day(),
            "pais": self.one("mexico", "mexico", "Mexico", "colombia"),
        }

    def status(self) -> Row:
        status = self.one(
            "Cierre - Comprado",
            "cierre - comprado",
            "Cierre - Comprado ",
            "Contactado",
            "Éxito",
        )
        return {"nid": self.nid(), "fecha": self.moment(null=0.15), "valor": status}

    def dictionary_row(self) -> Row:
        tag = self.one(*CAMPAIGNS)
        return {
            "campana_mercadeo_original": tag,
            "mkt_campaign_name": self.one(tag, self.one(*CAMPAIGNS)),
            "mkt_channel_big": self.one(*CHANNELS),
            "mkt_channel_medium": self.one("WEB Paid", "Paid", "WEB Community", ""),
            "mkt_platform": self.one(*PLATFORMS),
            "mkt_media": self.one("Paid", "Organic", ""),
        }

    def spend(self) -> Row:
        return {
            "fecha": self.day(),
            "plataforma": self.one(*PLATFORMS),
            "campana_original": self.one(*CAMPAIGNS),
            "campana": self.one("normalizada", ""),
            "spend": self.one(*AMOUNTS, null=0.2),
            "clics": self.one(*COUNTS, null=0.2),
            "impresiones": self.one(*COUNTS, null=0.2),
            "producto": self.one("Venta", "Renta"),
            "canal_adquisicion": self.one(
                "Web", "Lead Form", "Valuador", "Otro", null=0.3
            ),
        }

    def regional(self) -> Row:
        amount_columns = (
            "valor_original",
            "conversion_usd",
            "conversion_cop",
            "conversion_mxn",
        )
        return self.spend() | {
            "pais": self.one("Mexico", "Mexico", "Colombia"),
            "fecha": self.one(*BOUNDARY_DATES[4:23]),
            "campana_original": self.one(
                "g_sem_casa", "FB_Sitio_Ensayo_DP", "", null=0.2
            ),
            "region": self.one("norte", "Norte", "desconocida"),
            "fuente": self.one("WEB", "NULL", "", null=0.4),
            "area_metropolitana": self.one("Llano", "Valle", "otros"),
            "moneda": self.one("USD", "MXN", "", null=0.5),
            **{column: self.one(*AMOUNTS, null=0.2) for column in amount_columns},
        }

    def control(self) -> Row:
        return {
            "plataforma": self.one(*PLATFORMS),
            "mes": self.one("2026-01", "2026-02", "2026-05", "2026-07", "enero"),
            "spend_usd": self.one(*AMOUNTS),
            "impresiones": self.one(0, 1, 200),
            "clics": self.one(0, 10, 200),
        }

    def load(self) -> Row:
        return {
            "fecha": self.one(*BOUNDARY_DATES[17:21], date(2026, 10, 15)),
            "campana_original": self.one(
                "Chatbot_Captacion_Pais", "chatbot_b", "otra", ""
            ),
            "spend": self.one(1.005, 20.0, null=0.2),
            "clics": self.one(3),
            "impresiones": self.one(0, null=0.02),
            "cargado_en": datetime(2026, 11, self.random.randint(1, 8)),
            "cargado_por": self.one("analista@equipo.example"),
        }

    def insight(self) -> object:
        date_str = self.one(
            "2026-09-08",
            "2026-09-09",
            "2026-09-22T23:30:00-06:00",
            "2026-10-15",
            "2026-02-30",
            null=0,
        )
        epoch_time = self.one(
            1788930000, "1788933600", 1788933599999, 178893360, null=0
        )
        field_values = {
            "campaign.name": self.one("Chatbot_Captacion_Pais", "CHATBOT_otoño", ""),
            "campaign.spend": self.one(
                10.005, "7.5", "1e2", -3, "n/d", "NaN", "12d", True, [1]
            ),
            "campaign.clicks": self.one(3, "4", ""),
            "campaign.impressions": self.one(100, 0.5),
            "metadata.readable_time": self.one(
                date_str,
                date_str,
                epoch_time,
                "Sep 9, 2026",
                "Sep 31, 2026",
                "ayer",
                "",
            ),
        }
        record = {
            key: self.one(date_str, epoch_time)
            for key in ("date", "day")
            if self.random.random() < 0.3
        }
        for field_path, value in field_values.items():
            parent, name = field_path.split(".")
            for key_variant in self.random.sample(
                [field_path, "nested", name, f"{parent}_{name}"],
                self.one(0, 1, 2, null=0),
            ):
                if key_variant == "nested":
                    record.setdefault(parent, {})[name] = value
                else:
                    record[key_variant] = value
                value = self.one(value, "99")
        return self.one(*[record] * 30, 5, "text", null=0.02)

    def result_page(self) -> dict:
        columns = self.random.sample(
            [
                "date",
                "plataforma",
                "campana_original",
                "spend",
                "clicks",
                "impressions",
                "x",
            ],
            6,
        )
        text_choices = {
            "date": ["2026-01-01", "2026-09-22", "2026-09-23", "2026-9-2"],
            "plataforma": PLATFORMS,
        }
        numeric_choices = ["1.5", "1.2E3", "-0.005", "", "Infinity"]
        rows = [
            {
                "f": [
                    {"v": self.one(*text_choices.get(column, numeric_choices))}
                    for column in columns
                ]
            }
            for _ in range(8)
        ]
        return {
            "schema": {"fields": [{"name": column} for column in columns]},
            "rows": [*rows, {"f": []}, {}],
        }

    def page(self, page_id: int) -> Row:
        endpoint = self.one("insights", "insights", "query_result", null=0)
        payload = (
            {"data": [self.insight() for _ in range(12)]}
            if endpoint == "insights"
            else self.result_page()
        )
        body = json.dumps(payload)
        return {
            "page_id": page_id,
            "endpoint": endpoint,
            "fetched_at": datetime(2026, 12, self.random.randint(1, 3)),
            "http_status": self.one(*[200] * 9, 500, null=0),
            "body": self.one(
                *[body] * 14, body[:-1], body + "<html>", body + body, "{}", ""
            ),
        }

    def sheet(self, export_id: int) -> Row:
        amounts = [
            "18.5",
            '"1.293,71"',
            '"1,293.71"',
            '" 2,5 "',
            "-0.25",
            "50",
            "0",
            "",
            "s/d",
            "1.",
            '"""3"""',
        ]
        choices_by_column = {
            "fecha": [
                "2026-09-09",
                "9/9/2026",
                '"22/09/2026"',
                " 2026-10-15 ",
                "31/2/2026",
                "2026-9-9",
                "Total",
                "",
            ],
            "spend_mxn": amounts,
            "tipo_cambio": amounts,
            "clicks": ["3", '"4"', "1.5", "", "x"],
            "impressions": ["100", " 7 ", "-1"],
            "notas": ["", '"ver ""a"", b"'],
        }
        columns = self.random.sample(list(choices_by_column), self.one(6, 6, 5, null=0))
        header = [
            self.one(column, f" {column.upper()} ", f'"{column}"', null=0)
            for column in columns
        ]
        rows = [
            [self.random.choice(choices_by_column[column]) for column in columns][
                : self.one(6, 6, 6, 3, 0, null=0)
            ]
            for _ in range(self.one(0, 12, 12, null=0))
        ]
        csv_text = self.one("\n", "\r\n", null=0).join(
            ",".join(row) for row in [header, *rows]
        )
        return {
            "export_id": export_id,
            "campana": self.one(
                "Chatbot_Captacion_Pais", f"hoja_{export_id % 9}", null=0
            ),
            "fetched_at": datetime(2026, 12, self.random.randint(1, 2)),
            "prioridad": self.random.randint(1, 2),
            "body": self.one(
                *[csv_text] * 4,
                "\N{ZERO WIDTH NO-BREAK SPACE}" + csv_text,
                "\n <html>",
                "",
            ),
        }

    def workbook(self) -> list[Row]:
        def plan_row() -> list[object]:
            heading = self.one(
                *["", "7", "2.5"] * 4,
                "Mensuales",
                " Semanales ",
                "Anuales",
                "Ciclos",
                "mensuales",
            )
            start_date = self.one(
                "2026-11-17", "2026-12-01", "2024-01-01", "2026-02-30"
            )
            targets = (
                self.one("10", "2.5", "-2.5", "0.0005", "1.0045", "0", "#N/A", " 8 ")
                for _ in range(5)
            )
            return [
                heading,
                None,
                start_date,
                None,
                self.one("2026-11-30", "2026-12-28"),
                *targets,
            ]

        cells = []
        for sheet_name, extra_segment in (
            ("MX Fuentes", "Brokers"),
            ("MX Inversion", "Brand"),
            ("Notas", "Otros"),
        ):
            segment_header = [None] * 5 + [
                "TOTAL",
                " WEB Paid",
                "WEB Paid",
                extra_segment,
                "Lead Forms",
            ]
            type_header = [None] * 5 + ["Meta", "Meta ", "Meta", "Meta", "meta"]
            cells += sheet_cells(
                sheet_name,
                [segment_header, type_header, *(plan_row() for _ in range(150))],
            )
        rate_dates = (
            "2026-09-01",
            " 2026-09-30",
            "2026-08-01",
            "2026-12-05",
            "2026-02-30",
            "",
        )
        exchange_rates = ("18.00005", "17.5", " 19 ", "0", "18,5", "#N/A")
        return cells + sheet_cells(
            "TRM",
            (
                [None, None, None, self.one(*rate_dates), self.one(*exchange_rates)]
                for _ in range(60)
            ),
        )
