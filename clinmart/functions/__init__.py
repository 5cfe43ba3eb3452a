"""Column-level building blocks: cleaning, parsing, rounding, scores and keys."""

from clinmart.functions.keys import surrogate_key
from clinmart.functions.numeric import (
    BMI_EDGES,
    BMI_LABELS,
    RISK_EDGES,
    RISK_LABELS,
    RISK_SCORE_WEIGHTS,
    band,
    bmi_band,
    cap,
    fix_sign,
    is_number_text,
    mean_of_parts,
    mean_parts,
    merge_mean_parts,
    null_out_of_range,
    risk_band,
    round_half_away,
    round_to_int,
    stable_mean,
    to_id,
    to_measure,
    uniform_fill,
    weighted_score,
)
from clinmart.functions.temporal import (
    batch_day,
    calendar_parts,
    parse_utc_timestamp,
    text_day,
    utc_date,
    utc_wall_time,
)
from clinmart.functions.text import (
    CITY_CODES,
    CITY_STATES,
    decode_city,
    lookup,
    name_or_unknown,
    normalize_gender,
    recode,
    state_of_city,
    tidy_code,
    tidy_text,
)

__all__ = [
    "BMI_EDGES",
    "BMI_LABELS",
    "CITY_CODES",
    "CITY_STATES",
    "RISK_EDGES",
    "RISK_LABELS",
    "RISK_SCORE_WEIGHTS",
    "band",
    "batch_day",
    "bmi_band",
    "calendar_parts",
    "cap",
    "decode_city",
    "mean_of_parts",
    "mean_parts",
    "merge_mean_parts",
    "stable_mean",
    "fix_sign",
    "is_number_text",
    "lookup",
    "name_or_unknown",
    "normalize_gender",
    "null_out_of_range",
    "parse_utc_timestamp",
    "recode",
    "risk_band",
    "round_half_away",
    "round_to_int",
    "state_of_city",
    "surrogate_key",
    "text_day",
    "tidy_code",
    "tidy_text",
    "to_id",
    "to_measure",
    "uniform_fill",
    "utc_date",
    "utc_wall_time",
    "weighted_score",
]
