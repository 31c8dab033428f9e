"""Declared schemas of every input and output table.

Every reader binds columns by name against these schemas, so a reordered or
widened source never shifts values between columns.  Timestamps are
``timestamp_ntz``: UTC or local wall-clock time is a property of the column,
never of the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


OPS_DIM_REGION = _schema(("sk_region", L), ("id_region", S), ("ds_time_zone", S))
OPS_DIM_AGENCY = _schema(("sk_agency", L), ("id_agency", S))
OPS_DIM_END_STATE = _schema(("sk_end_state", L), ("ds_end_state", S))
OPS_DIM_DRIVER = _schema(
    ("sk_driver", L), ("id_driver", S), ("ds_name", S), ("ds_surname", S), ("fk_applicant_id", L)
)
OPS_DIM_USER = _schema(
    ("id_user", S), ("ds_email", S), ("ds_name", S), ("ds_surname", S), ("fk_company_id", L)
)
LGT_FAC_APPLICANTDETAIL = _schema(("sk_applicantdetail", L), ("ds_driver_invitation_code", S))
OPS_FAC_JOURNEY = _schema(
    ("sk_journey", L),
    ("id_journey", S),
    ("fk_agency_id", L),
    ("fk_region_id", L),
    ("fk_driver_id", L),
    ("fk_end_state_id", L),
    ("dt_start_local_at", D),
    ("tm_start_utc_at", TS),
    ("tm_loaded_utc_at", TS),
)
OPS_FAC_JOURNEYTOTALS = _schema(("fk_journey_id", L), ("ds_pricing_source", S), ("ds_alerts", S))
OPS_FAC_JOURNEY_MIN_DO_DRIVER = _schema(
    ("sk_journey", L), ("fk_driver_id", L), ("tm_start_local_at", TS)
)

REFERRAL_REGION_CONFIG = _schema(
    ("region_id", S),
    ("required_do_num", I),
    ("week_num_limit", I),
    ("amount_granted_godfather", I),
    ("amount_granted_applicant", I),
    ("currency", S),
    ("currency_factor", I),
    ("tax_code", S),
    ("created_at", TS),
)

# The 26 participant columns, in the order the state table stores them.
REFERRAL_PARTICIPANTS = _schema(
    ("applicant_id", S),
    ("applicant_email", S),
    ("applicant_fullname", S),
    ("first_do_journey_id", S),
    ("first_do_local_dttm", TS),
    ("dateline_dttm", TS),
    ("first_do_region_id", S),
    ("timezone", S),
    ("first_do_agency_id", S),
    ("applicant_code", S),
    ("godfather_id", S),
    ("do_num", L),
    ("state", S),
    ("conditions_week_num", I),
    ("conditions_required_do", I),
    ("conditions_amount_granted_godfather", I),
    ("conditions_amount_granted_applicant", I),
    ("bonus_request_id", S),
    ("created_at_utc", TS),
    ("updated_at_utc", TS),
    ("updated_at_local", TS),
    ("do_strange_num", L),
    ("currency", S),
    ("currency_factor", I),
    ("tax_code", S),
    ("godfather_fullname", S),
)
PARTICIPANT_COLUMNS = REFERRAL_PARTICIPANTS.fieldNames()

# The 13 ledger columns a payment run writes; the store adds id and the sync columns.
LEDGER_WRITTEN = _schema(
    ("referral_bonus_id", S),
    ("region_id", S),
    ("timezone", S),
    ("driver_id", S),
    ("amount", I),
    ("currency", S),
    ("currency_factor", I),
    ("tax_code", S),
    ("amount_dated_at", D),
    ("notes", S),
    ("explanation", S),
    ("category", S),
    ("created_at_utc", TS),
)
LEDGER_WRITTEN_COLUMNS = LEDGER_WRITTEN.fieldNames()

REFERRAL_BONUS_REQUEST = StructType(
    [StructField("id", L, True)]
    + list(LEDGER_WRITTEN.fields)
    + [StructField("sended_to_couch", S, True), StructField("couchdb_id", S, True)]
)
LEDGER_COLUMNS = REFERRAL_BONUS_REQUEST.fieldNames()

# What the payment store is told about a ledger row.
PAYMENT = _schema(
    ("id", L), ("referral_bonus_id", S), ("region_id", S), ("driver_id", S), ("amount", I), ("currency", S),
    ("currency_factor", I), ("tax_code", S), ("amount_dated_at", D), ("category", S), ("created_at_utc", TS),
)
PAYMENT_COLUMNS = PAYMENT.fieldNames()
PAYMENT_DOCUMENT = StructType([*PAYMENT.fields, StructField("payload", S, True)])
LEDGER_MARKS = _schema(("id", L), ("referral_bonus_id", S), ("sended_to_couch", S), ("couchdb_id", S))

# A bonus request is a ledger row plus the two routing columns that are not stored.
BONUS_REQUEST = StructType(
    list(LEDGER_WRITTEN.fields) + [StructField("applicant_id", S, True), StructField("type", S, True)]
)

OUTBOX = _schema(
    ("dedup_key", S), ("kind", S), ("campaign_id", S), ("recipient", S), ("payload", S)
)
PROFILE_DOCUMENT = _schema(("audience", S), ("recipient", S), ("payload", S))

TABLES: dict[str, StructType] = {
    "ops_dim_region": OPS_DIM_REGION,
    "ops_dim_agency": OPS_DIM_AGENCY,
    "ops_dim_end_state": OPS_DIM_END_STATE,
    "ops_dim_driver": OPS_DIM_DRIVER,
    "ops_dim_user": OPS_DIM_USER,
    "lgt_fac_applicantdetail": LGT_FAC_APPLICANTDETAIL,
    "ops_fac_journey": OPS_FAC_JOURNEY,
    "ops_fac_journeytotals": OPS_FAC_JOURNEYTOTALS,
    "ops_fac_journey_min_do_driver": OPS_FAC_JOURNEY_MIN_DO_DRIVER,
    "referral_region_config": REFERRAL_REGION_CONFIG,
    "referral_participants": REFERRAL_PARTICIPANTS,
    "referral_bonus_request": REFERRAL_BONUS_REQUEST,
}

# Dimensions whose row count does not grow with the business; readers may
# broadcast them after checking the bound (see ``sources.tables.dimension``).
FIXED_DIMENSIONS = {"ops_dim_region": 10_000, "ops_dim_agency": 100_000, "ops_dim_end_state": 1_000}

__all__ = [
    "ArrayType",
    "BooleanType",
    "DoubleType",
    "TABLES",
    "FIXED_DIMENSIONS",
    "PARTICIPANT_COLUMNS",
    "LEDGER_COLUMNS",
    "LEDGER_WRITTEN_COLUMNS",
    "PAYMENT_COLUMNS",
]
