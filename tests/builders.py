"""Small hand-built programme tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from padrino.sources import schemas

T = dt.datetime
D = dt.date


def write_tables(spark, root: str, **tables: list[dict]) -> str:
    """Write every programme table under ``root``; tables not given are empty."""
    os.makedirs(root, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def participant(**kw) -> dict:
    row = {
        "applicant_id": "a1",
        "applicant_email": "a1@x.test",
        "applicant_fullname": "Ana One",
        "first_do_journey_id": "j-first",
        "first_do_local_dttm": T(2024, 1, 20, 7, 0),
        "dateline_dttm": T(2024, 2, 14, 7, 0, 1),
        "first_do_region_id": "lima",
        "timezone": "America/Lima",
        "first_do_agency_id": "ag",
        "applicant_code": "g1@x.test",
        "godfather_id": "g1",
        "do_num": 0,
        "state": "on_time",
        "conditions_week_num": 2,
        "conditions_required_do": 3,
        "conditions_amount_granted_godfather": 1000,
        "conditions_amount_granted_applicant": 500,
        "bonus_request_id": None,
        "created_at_utc": T(2024, 1, 21, 6, 0),
        "updated_at_utc": T(2024, 1, 21, 6, 0),
        "updated_at_local": None,
        "do_strange_num": 0,
        "currency": "PEN",
        "currency_factor": 100,
        "tax_code": "",
        "godfather_fullname": "Gus One",
    }
    row.update(kw)
    return row


REGIONS = [
    {"sk_region": 1, "id_region": "lima", "ds_time_zone": "America/Lima"},
    {"sk_region": 2, "id_region": "madrid", "ds_time_zone": "Europe/Madrid"},
    {"sk_region": 3, "id_region": "lab", "ds_time_zone": None},
]
END_STATES = [{"sk_end_state": 4, "ds_end_state": "drop off"}, {"sk_end_state": 7, "ds_end_state": "error"}]
AGENCIES = [{"sk_agency": 1, "id_agency": "ag"}, {"sk_agency": -1, "id_agency": "unknown"}]


def journey(sk: int, driver: int, start: T, region: int = 1, end_state: int = 4, local_date: D | None = None) -> dict:
    return {
        "sk_journey": sk,
        "id_journey": f"j{sk}",
        "fk_agency_id": 1,
        "fk_region_id": region,
        "fk_driver_id": driver,
        "fk_end_state_id": end_state,
        "dt_start_local_at": local_date or start.date(),
        "tm_start_utc_at": start,
        "tm_loaded_utc_at": start + dt.timedelta(hours=1),
    }
