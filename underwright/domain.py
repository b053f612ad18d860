"""Lending domain definitions: code lists, model features, time windows and decision thresholds."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

# Composite key: household, contract, card and drawdown number.
DOSSIER_KEY = ("tdprnfoy", "tdprncont", "tdprncarte", "tdprndt")

# Label column: 1 for a good payer, 0 for a bad payer. Scores are the predicted probability of a good payer.
TARGET = "bp"

# Sentinel activation date for cards that were never used.
NEVER_ACTIVATED = 99999999

# Two-digit years above this value are interpreted as 19xx.
CENTURY_PIVOT = 23

# A card must be activated within this many months of application to be included in the modelling population.
MAX_ACTIVATION_MONTHS = 4

# Company numbers by entity.
ENTITY_COMPANIES = {"A": (236, 240), "B": (133, 134, 237, 238, 239)}

# Status codes by final decision: financed (ACP), cancelled (SS), declined (REF).
DECISION_STATUSES = {
    "ACP": ("SAN", "ENC", "FIN", "RET", "SOL", "INS"),
    "SS": ("ANN", "SS", "PRA"),
    "REF": ("REF", "RAG"),
}

# Fraud review codes that indicate confirmed fraud.
FRAUD_CODES = ("CG1", "CG2")

# Occupation codes for which declared income is ignored.
NO_INCOME_OCCUPATIONS = (0, 89, 92, 94, 95, 98)

# Occupation codes by label.
OCCUPATION_CODES = {
    "liberal_profession": (20, 29),
    "Farmer": (1,),
    "Trader": (10, 11),
    "Artisan": (15,),
    "Stallholder": (19,),
    "worker": (25, 63, 64, 66, 68, 71, 72, 73, 80, 81, 86),
    "Managerial position": (28, 30, 31, 40, 41, 48, 55),
    "Employee": (50, 51, 60, 70),
    "Military": (74,),
    "Retired": (90, 91),
    "Unemployed": (89, 92, 94, 98),
    "Temporary contract": (93, 96),
    "Security": (85,),
    "Agricultural worker": (2,),
    "Executive": (97, 99),
}

# Model inputs: eight numeric features, then eleven one-hot indicators for housing, family status and occupation.
NUMERIC_FEATURES = (
    "age_tit",
    "ressource",
    "ancien_banc_tit",
    "mrev_tit",
    "ancien_prof_tit",
    "zcom_sr_cl_mimpots",
    "charge",
    "ratio_ress_rav",
)
INDICATOR_FEATURES = (
    "mclfchab1_l",
    "csp_tit_worker",
    "csp_tit_others",
    "mclfchab1_p",
    "mclfchab1_f",
    "mclfcsitfam_k",
    "mclfcsitfam_m",
    "csp_tit_managerial_position",
    "mclfcsitfam_others",
    "csp_tit_retired",
    "mclfchab1_others",
)
MODEL_FEATURES = NUMERIC_FEATURES + INDICATOR_FEATURES
CATEGORIES = ("mclfchab1", "mclfcsitfam", "csp_tit")

# Extended numeric feature set used to compare learners in the model study.
STUDY_NUMERIC_FEATURES = (*NUMERIC_FEATURES, "ancbanc_tit", "rav", "rav_rev", "tx_edt")

# Feature selection candidates for the model study, in feature matrix order: numeric, binary, then categorical.
CANDIDATE_FEATURES = (
    *(
        "zcom_sr_cl_mimpots",
        "mrev_tit",
        "nb_enf",
        "ressource",
        "charge",
        "ancbanc_tit",
        "dma",
        "mdprbduree",
    ),
    *(
        "mdecouvert",
        "ancien_banc_tit",
        "ancien_prof_tit",
        "rav",
        "ratio_ress_rav",
        "rav_rev",
        "tx_edt",
        "age_tit",
    ),
    *("flag_ctx", "flag_actif", "fraudeur", "acp", "ss", "ref", "flag_finance"),
    *("decision_finale", *CATEGORIES, "mdprcprodcom", "mdprctypeprod"),
)

MISSING_LEVEL = "Missing"
OTHERS_LEVEL = "others"
RARE_SHARE = 0.05

PRODUCTION_VERSION = "1.0.0"
EVALUATION_THRESHOLD = 0.5
DECISION_THRESHOLD = 0.915

# A population stability index (PSI) at or above this threshold indicates drift.
DRIFT_PSI = 0.2

TEST_SHARE = 0.3
SEED = 42


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A start or end of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2014-05..2015-12``, ``2014-05-01..2015-12-15`` or ``2016-01..``. A month counts whole."""
        start, separator, end = text.partition("..")
        if not separator:
            raise ValueError(f"expected START..END, got {text!r}")
        return cls(_parse_day(start, month_end=False), _parse_day(end, month_end=True))

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"


def _parse_day(text: str, month_end: bool) -> date | None:
    if not text:
        return None
    if text.count("-") != 1:
        return date.fromisoformat(text)
    year, month = map(int, text.split("-"))
    return date(year, month, calendar.monthrange(year, month)[1] if month_end else 1)


MODELLING_WINDOW = Period.parse("2014-05..2015-12")
MONITORING_WINDOW = Period.parse("2016-01..2016-08")
MONITORING_YEAR = Period.parse("2016-01..2016-12")

# Periods compared in the risk study to select the windows above.
CANDIDATE_PERIODS = {
    "DF1": MODELLING_WINDOW,
    "DF2": Period.parse("2014-05..2015-04"),
    "DF3": Period.parse("2015-01..2015-12"),
    "DF4": MONITORING_YEAR,
}
