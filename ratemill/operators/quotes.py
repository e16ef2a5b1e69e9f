"""Parse and validate raw text quotes into typed rates.

A *landing* is one complete rate sheet in the raw zone: all rows with the same source, feed date and landing timestamp.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df, create_small_df
from ratemill.functions.decimals import from_ticks, to_ticks
from ratemill.functions.parsing import (
    QUOTE_FAULTS,
    parse_comma_decimal,
    parse_nominal,
    quote_fault,
    rate_per_unit,
)
from ratemill.operators.skew import skew_aware_join
from ratemill.operators.versions import latest_version
from ratemill.schemas import FEED_DAY_KEY, LANDING_KEY, TRACKED_CODES

# Enough for every three-letter uppercase code, with headroom.
MAX_CURRENCIES = 20_000

# One row per landing: its first validation error in QUOTE_FAULTS order, its tracked quote count, and the lot size and
# lot price of each tracked code. The lot size is null for an unquoted code and NO_NOMINAL for a quote that lacks one.
LANDING_SUMMARY_SCHEMA = """
    source_id bigint, feed_date date, landed_at timestamp,
    fault_no int, quote_rows bigint, nominals array<int>, ticks array<bigint>"""
NO_NOMINAL = -1

# Number of bits in a bigint, excluding the sign bit.
CODES_PER_MASK = 63


def collect_currency_codes(currencies: DataFrame) -> tuple[str, ...]:
    """Collect the sorted currency codes to the driver, raising if the table exceeds `MAX_CURRENCIES` rows."""
    rows = currencies.select("char_code").take(MAX_CURRENCIES + 1)
    if len(rows) > MAX_CURRENCIES:
        raise ValueError(f"The currency table has more than {MAX_CURRENCIES} rows.")
    return tuple(sorted(row.char_code for row in rows))


def normalize_rates(raw: DataFrame, codes: Sequence[str] = TRACKED_CODES) -> DataFrame:
    """Parse tracked quotes into typed rates without a shuffle. Drops only invalid rows, not their whole landing."""
    return _as_rates(
        _parse_quotes(raw.where(_is_tracked(codes))).where(F.col("fault").isNull())
    )


def get_rejected_quotes(
    raw: DataFrame, codes: Sequence[str] = TRACKED_CODES
) -> DataFrame:
    """Return the tracked quotes that `normalize_rates` drops, with their original text and rejection `reason`."""
    invalid_quotes = _parse_quotes(raw.where(_is_tracked(codes))).where(
        F.col("fault").isNotNull()
    )
    return invalid_quotes.selectExpr(
        *LANDING_KEY,
        "char_code",
        "nominal_text AS nominal",
        "value_text AS value",
        "fault AS reason",
    )


def summarize_landings(
    raw: DataFrame, codes: Sequence[str] = TRACKED_CODES
) -> DataFrame:
    """Aggregate each landing into one `LANDING_SUMMARY_SCHEMA` row with everything needed to validate and load it.

    Each code has a fixed array index, so a landing of any size is reduced to one small row before the shuffle.
    Untracked quotes are nulled rather than dropped, because a landing without tracked quotes still overwrites its day.
    """
    if not codes:
        raise ValueError("No currency is tracked.")
    code_index = F.col("slot")
    indexed = raw.withColumn(
        "slot", F.array_position(F.lit(list(codes)), F.col("char_code")) - 1
    )
    untracked_nulled = indexed.withColumns(
        {name: F.when(code_index >= 0, F.col(name)) for name in ("nominal", "value")}
    )
    quotes = _parse_quotes(untracked_nulled).withColumns(
        {
            "fault_no": F.array_position(
                F.lit(list(QUOTE_FAULTS)), F.col("fault")
            ).cast("int"),
            "quote_rows": F.when(code_index >= 0, 1).otherwise(0),
            "nominal": F.coalesce("nominal", F.lit(NO_NOMINAL)),
            "ticks": to_ticks(F.col("value")),
        }
    )
    return _tallies(
        quotes,
        nominals=[
            F.when(code_index == index, F.col("nominal")) for index in range(len(codes))
        ],
        ticks=[
            F.when(code_index == index, F.col("ticks")) for index in range(len(codes))
        ],
    )


def merge_landing_summaries(
    summaries: DataFrame, codes: Sequence[str] = TRACKED_CODES
) -> DataFrame:
    """Merge partial summaries into one row per landing. All must have been built with the same `codes`."""
    return _tallies(
        summaries,
        nominals=[F.col("nominals")[index] for index in range(len(codes))],
        ticks=[F.col("ticks")[index] for index in range(len(codes))],
    )


def validate_landings(
    summaries: DataFrame,
    known_codes: Collection[str],
    codes: Sequence[str] = TRACKED_CODES,
) -> DataFrame:
    """Add a rejection `reason` to each landing summary, or null if the landing is valid.

    Reasons in order of precedence: a quote's validation error, `repeated_code` (primary key violation), then
    `unknown_currency` (foreign key violation: a code not in `known_codes`).
    """
    unknown_code_nominals = [
        F.col("nominals")[index]
        for index, code in enumerate(codes)
        if code not in known_codes
    ]
    reason = F.coalesce(
        F.get(F.lit(list(QUOTE_FAULTS)), F.col("fault_no") - 1),
        F.when(
            F.col("quote_rows") > F.size(F.array_compact("nominals")), "repeated_code"
        ),
        *(
            F.when(nominal.isNotNull(), "unknown_currency")
            for nominal in unknown_code_nominals
        ),
    )
    return summaries.withColumn("reason", reason)


def get_latest_valid_rates(
    raw: DataFrame, codes: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rates for `codes` from the latest valid landing per source and day, and the rejected landings.

    Validation works as for landing summaries, but uses bitmasks instead of arrays: a landing has a duplicate code if
    it has more quotes than set bits. Fetching the values then needs a join, a trade-off that suits hundreds of codes.
    Other quotes are nulled rather than dropped, so the same scan also finds landings that contain none of `codes`.
    """
    code_bit_rows = [
        (code, index // CODES_PER_MASK, 1 << index % CODES_PER_MASK)
        for index, code in enumerate(set(codes))
    ]
    code_bits = create_small_df(
        raw.sparkSession, code_bit_rows, "char_code string, mask_no int, bit bigint"
    )
    with_bits = raw.join(F.broadcast(code_bits), "char_code", "left").fillna(
        0, "mask_no"
    )
    untracked_nulled = with_bits.withColumns(
        {
            name: F.when(F.col("bit").isNotNull(), F.col(name))
            for name in ("nominal", "value")
        }
    )
    mask_checks = (
        _parse_quotes(untracked_nulled)
        .groupBy(*LANDING_KEY, "mask_no")
        .agg(
            F.min(F.array_position(F.lit(list(QUOTE_FAULTS)), F.col("fault"))).alias(
                "fault_no"
            ),
            (F.count("bit") > F.bit_count(F.bit_or("bit"))).alias("repeats"),
        )
    )
    first_error = F.get(F.lit(list(QUOTE_FAULTS)), F.min("fault_no").cast("int") - 1)
    reason = F.coalesce(first_error, F.when(F.max("repeats"), "repeated_code"))
    landings = checkpoint_df(
        mask_checks.groupBy(*LANDING_KEY).agg(reason.alias("reason"))
    )
    latest_valid = (
        landings.where(F.col("reason").isNull())
        .groupBy(*FEED_DAY_KEY)
        .agg(F.max("landed_at").alias("landed_at"))
    )
    return normalize_rates(
        skew_aware_join(raw, latest_valid, LANDING_KEY, "left_semi"), codes
    ), refused_landings(landings)


def refused_landings(landings: DataFrame) -> DataFrame:
    """Return the key and rejection `reason` of each landing that failed validation."""
    return landings.where(F.col("reason").isNotNull()).select(*LANDING_KEY, "reason")


def get_latest_valid_landings(landings: DataFrame) -> DataFrame:
    """Return the latest landing that passed validation for each source and day."""
    return latest_version(
        landings.where(F.col("reason").isNull()), FEED_DAY_KEY, ["landed_at"]
    )


def extract_landing_rates(
    landings: DataFrame, codes: Sequence[str] = TRACKED_CODES
) -> DataFrame:
    """Explode valid landing summaries into one rate per quoted currency."""
    exploded_cols = F.inline(
        F.arrays_zip(F.lit(list(codes)), "nominals", "ticks")
    ).alias("char_code", "nominal", "ticks")
    quotes = landings.select(*LANDING_KEY, exploded_cols).where(
        F.col("nominal").isNotNull()
    )
    numeric_cols = {
        "nominal": F.nullif("nominal", F.lit(NO_NOMINAL)),
        "value": from_ticks(F.col("ticks")),
    }
    return _as_rates(quotes.withColumns(numeric_cols))


def source_days(landings: DataFrame) -> DataFrame:
    """Select each row's `source_id` and its `feed_date` as `rate_date`."""
    return landings.select("source_id", F.col("feed_date").alias("rate_date"))


def _is_tracked(codes: Sequence[str]) -> Column:
    return F.col("char_code").isin(list(codes))


def _parse_quotes(raw: DataFrame) -> DataFrame:
    value_text = F.col("value_text")
    nominal_text = F.col("nominal_text")
    parsed = F.struct(
        parse_comma_decimal(value_text).alias("value"),
        parse_nominal(nominal_text).alias("nominal"),
    )
    # The generator blocks predicate pushdown. Filters pushed below a plain projection would parse each string again.
    return (
        raw.withColumnsRenamed({"value": "value_text", "nominal": "nominal_text"})
        .select("*", F.inline(F.array(parsed)))
        .withColumn(
            "fault",
            quote_fault(value_text, F.col("value"), nominal_text, F.col("nominal")),
        )
    )


def _tallies(
    df: DataFrame, nominals: Sequence[Column], ticks: Sequence[Column]
) -> DataFrame:
    return df.groupBy(*LANDING_KEY).agg(
        F.min("fault_no").alias("fault_no"),
        F.sum("quote_rows").alias("quote_rows"),
        F.array(*map(F.max, nominals)).alias("nominals"),
        F.array(*map(F.max, ticks)).alias("ticks"),
    )


def _as_rates(quotes: DataFrame) -> DataFrame:
    """Project quotes to the rates schema. `rate_date` is the requested feed date, never the date in the payload."""
    return quotes.select(
        "source_id",
        F.col("feed_date").alias("rate_date"),
        "char_code",
        "nominal",
        "value",
        rate_per_unit(F.col("value"), F.col("nominal")).alias("rate_per_unit"),
        "landed_at",
    )
