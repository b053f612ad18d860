"""Declared schemas for CSV and streaming inputs."""

from __future__ import annotations

from collections.abc import Mapping

# Application extract fields, in file order. The suffix __1 denotes the holder and __2 the spouse.
EXTRACT_FIELDS = {
    "tdprnfoy": "bigint",
    "tdprncont": "bigint",
    "tdprncarte": "bigint",
    "tdprndt": "bigint",
    "tdprdcreat": "int",
    "activite_date_min": "int",
    "zcom_se_nsoc": "int",
    "tdprcposa": "string",
    "mouch_atena_fraudcode": "string",
    "datrans": "int",
    "mcliccsp__1": "int",
    "mcliccsp__2": "int",
    "mclimress__1": "double",
    "mclimress__2": "double",
    "mclidnais__1": "string",
    "mclidnais__2": "string",
    "mclicancprof__1": "string",
    "mclicancprof__2": "string",
    "mbqrbouvcpte__1": "double",
    "mbqrbouvcpte__2": "double",
    "mclfcanchab1": "double",
    "mclfmallocfam": "double",
    "mclfmalloclog": "double",
    "mclfmfraisgard": "double",
    "mcpfmmensres1": "double",
    "mcpfmmensres2": "double",
    "zcom_sr_cl_mimpots": "double",
    "mclfbenf": "string",
    "mdcomdma": "bigint",
    "mdprmdeco": "bigint",
    "mclfchab1": "string",
    "mclfcsitfam": "string",
    "mdprbduree": "double",
    "mdprcprodcom": "string",
    "mdprctypeprod": "string",
    "hmin_r1_min": "double",
    "hmin_r2_min": "double",
    "hmin_r3_min": "double",
    "hmin_r4_min": "double",
    "hmin_r5_min": "double",
    "hmin_r6_min": "double",
    "hmin_ctx_min": "double",
    "nb_obs": "int",
}

# Measure columns of a staged portfolio, which is delivered with its features already derived.
STAGED_MEASURES = (
    "age_tit",
    "mrev_tit",
    "mrev_cj",
    "ressource",
    "charge",
    "ancbanc_tit",
    "ancien_banc_tit",
    "ancien_prof_tit",
    "ratio_ress_rav",
    "rav_rev",
    "tx_edt",
    "zcom_sr_cl_mimpots",
    "dma",
    "nb_enf",
)

TABLE_FIELDS = {
    "applications": {"app_id": "bigint", **EXTRACT_FIELDS},
    "extract_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "extracted_on": "date",
        "delivered_at": "timestamp_ntz",
        "line_no": "int",
        "line": "string",
    },
    "staged_features": {
        "stage_id": "bigint",
        **dict.fromkeys(("gen_demande", "gen_active"), "date"),
        **dict.fromkeys(
            ("horizon_activ", "flag_finance", "fraudeur", "flag_actif"), "int"
        ),
        **dict.fromkeys(STAGED_MEASURES, "double"),
        **dict.fromkeys(
            ("mclfchab1", "mclfcsitfam", "csp_tit", "mdprcprodcom"), "string"
        ),
        "weight": "double",
        "bp": "int",
    },
    "score_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
