"""Features derived from raw applications: generations, tenure, budget, decision and default flags."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from underwright.domain import (
    DECISION_STATUSES,
    DOSSIER_KEY,
    ENTITY_COMPANIES,
    FRAUD_CODES,
    NEVER_ACTIVATED,
    NO_INCOME_OCCUPATIONS,
    OCCUPATION_CODES,
)
from underwright.functions.criteria import in_default
from underwright.functions.dates import (
    birth_year,
    full_year,
    month_of,
    months_between,
    parse_two_digit_int,
    year_of,
)
from underwright.functions.numbers import nan_to_null, ratio, sum_ignoring_missing
from underwright.functions.sql import (
    flag,
    is_one_of,
    code_to_label,
    quoted,
    with_columns,
)
from underwright.operators.checks import require_columns
from underwright.sources.schemas import EXTRACT_FIELDS


def _income_expr(occupation_col: str, income_col: str) -> str:
    return f"IF({is_one_of(occupation_col, NO_INCOME_OCCUPATIONS)}, 0D, {nan_to_null(income_col)})"


# SQL expression for each feature. Expressions may reference source columns and other features.
FEATURE_DEFINITIONS = {
    # Dossier identifiers and outcomes.
    "nodos": "concat_ws(' ', "
    + ", ".join(f"coalesce(string({key_col}), 'nan')" for key_col in DOSSIER_KEY)
    + ")",
    "entite": code_to_label("zcom_se_nsoc", ENTITY_COMPANIES),
    "decision_finale": code_to_label("tdprcposa", DECISION_STATUSES),
    "acp": flag("decision_finale = 'ACP'"),
    "ss": flag("decision_finale = 'SS'"),
    "ref": flag("decision_finale = 'REF'"),
    "flag_finance": flag(is_one_of("tdprcposa", DECISION_STATUSES["ACP"])),
    "fraudeur": flag(is_one_of("mouch_atena_fraudcode", FRAUD_CODES)),
    "flag_actif": flag(f"activite_date_min IS DISTINCT FROM {NEVER_ACTIVATED}"),
    "flag_ctx": flag("datrans IS NOT NULL"),
    # Request month, activation month and the months between them.
    "gen_demande": month_of("tdprdcreat"),
    "gen_active": month_of("activite_date_min"),
    "horizon_activ": months_between("tdprdcreat", "activite_date_min"),
    "request_year": year_of("tdprdcreat"),
    # Holder (tit) and spouse (cj): occupation, age, and employment, bank and residence tenure in years.
    "csp_tit": code_to_label("mcliccsp__1", OCCUPATION_CODES),
    "csp_cj": f"IF(mcliccsp__2 = 0, NULL, coalesce({code_to_label('mcliccsp__2', OCCUPATION_CODES)}, 'Else'))",
    "age_tit": f"double(request_year - {birth_year('mclidnais__1')})",
    "age_cj": f"double(request_year - {birth_year('mclidnais__2')})",
    "ancprof_tit": f"double({full_year(parse_two_digit_int('mclicancprof__1'))})",
    "ancprof_cj": f"double({full_year(parse_two_digit_int('mclicancprof__2'))})",
    "ancbanc_tit": full_year(nan_to_null("mbqrbouvcpte__1")),
    "ancbanc_cj": full_year(nan_to_null("mbqrbouvcpte__2")),
    "anc_hab": full_year(nan_to_null("mclfcanchab1")),
    "ancien_prof_tit": "request_year - ancprof_tit",
    "ancien_prof_cj": "request_year - ancprof_cj",
    "ancien_banc_tit": "request_year - ancbanc_tit",
    "ancien_banc_cj": "request_year - ancbanc_cj",
    "ancien_habit": "request_year - anc_hab",
    "nb_enf": parse_two_digit_int("mclfbenf"),
    # Monthly household budget: rav is residual income and tx_edt is the debt-to-income ratio.
    "mrev_tit": _income_expr("mcliccsp__1", "mclimress__1"),
    "mrev_cj": _income_expr("mcliccsp__2", "mclimress__2"),
    "ressource": sum_ignoring_missing(
        "mrev_tit", "mrev_cj", "mclfmallocfam", "mclfmalloclog"
    ),
    "charge": sum_ignoring_missing("mclfmfraisgard", "mcpfmmensres1", "mcpfmmensres2"),
    "rav": "ressource - charge",
    "ratio_ress_rav": ratio("ressource", "rav"),
    "rav_rev": ratio("rav", "mrev_tit + mrev_cj"),
    "tx_edt": ratio("charge", "ressource"),
    "dma": "mdcomdma / 100D",
    "mdecouvert": "mdprmdeco / 100D",
    # Candidate default definitions. The target, good payer (bp) or bad payer (mp), uses definition B.
    "defaut_b": flag(
        "hmin_r3_min > 0 AND hmin_r3_min < 13 OR hmin_ctx_min > 0 AND hmin_ctx_min < 13"
    ),
    "defaut_c": flag(in_default("R3", 12)),
    "mp": "defaut_b",
    "bp": "1 - defaut_b",
}

# Columns of the feature table used by the preprocessor and the model.
FEATURE_TABLE_COLUMNS = (
    "gen_demande",
    "gen_active",
    "horizon_activ",
    "age_tit",
    "ancbanc_tit",
    "ancien_banc_tit",
    "ancien_prof_tit",
    "mrev_tit",
    "ressource",
    "charge",
    "ratio_ress_rav",
    "zcom_sr_cl_mimpots",
    "flag_finance",
    "fraudeur",
    "flag_actif",
    "bp",
    "csp_tit",
    "mclfchab1",
    "mclfcsitfam",
)

_COLUMN_PATTERN = re.compile(
    rf"\b(?:{'|'.join([*FEATURE_DEFINITIONS, *EXTRACT_FIELDS])})\b"
)


def _resolve_dependency_layers(feature_names: Iterable[str]) -> list[list[str]]:
    """Topologically sort the features and their dependencies into layers, starting with the source columns."""
    depths: dict[str, int] = {}

    def get_depth(name: str) -> int:
        if name not in depths:
            dependencies = _COLUMN_PATTERN.findall(FEATURE_DEFINITIONS.get(name, ""))
            depths[name] = 1 + max(map(get_depth, dependencies), default=-1)
        return depths[name]

    max_depth = max(map(get_depth, feature_names), default=0)
    return [
        [name for name in depths if depths[name] == depth]
        for depth in range(max_depth + 1)
    ]


def get_source_columns(feature_names: Iterable[str]) -> list[str]:
    """Return the extract columns that the given features depend on."""
    return _resolve_dependency_layers(feature_names)[0]


def derive_features(
    applications: DataFrame, feature_names: Iterable[str] = tuple(FEATURE_DEFINITIONS)
) -> DataFrame:
    """Add the given features and their dependencies. Raise an error listing any missing source columns."""
    source_cols, *layers = _resolve_dependency_layers(feature_names)
    features_df = require_columns(applications, source_cols, "the application extract")
    for layer in layers:
        features_df = with_columns(
            features_df, **{name: FEATURE_DEFINITIONS[name] for name in layer}
        )
    return features_df


def build_feature_table(
    applications: DataFrame, condition: str = "true", extra_cols: Iterable[str] = ()
) -> DataFrame:
    """Return ``app_id``, the modelling columns and ``extra_cols`` for the rows matching ``condition``."""
    columns = list(dict.fromkeys(["app_id", *FEATURE_TABLE_COLUMNS, *extra_cols]))
    features_df = with_columns(
        derive_features(applications, columns),
        zcom_sr_cl_mimpots=nan_to_null("zcom_sr_cl_mimpots"),
    )
    return features_df.filter(condition).selectExpr(*map(quoted, columns))
