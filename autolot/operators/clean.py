"""Cleaning raw listing records into typed warehouse rows.

Each per-row step is a built-in expression; ``clean_listings`` applies
them in one projection and then keeps one row per cleaned id with a
single aggregation, so the whole job is one scan, one shuffle and one
write.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from autolot import presets
from autolot.functions.text import digits_as_long, digits_only
from autolot.schemas import WAREHOUSE_COLUMNS


def normalized_id(c: Column) -> Column:
    """A listing code reduced to its ASCII digits; text, so leading zeros stay."""
    return digits_only(c)


def quantity(c: Column) -> Column:
    """Mileage text to a bigint: every digit joined; separators, signs and points dropped."""
    return digits_as_long(c)


def local_date(c: Column, fmt: str = presets.PUBLISHED_DATE_FORMAT) -> Column:
    """Day-first date text to a timestamp at midnight; invalid text is NULL.

    The text has one or two digits where ``fmt`` has a day or month, and four
    for the year; the date parser alone would take more, and signs.
    """
    shape = re.sub("[a-zA-Z]+", lambda part: "[0-9]{4}" if part[0][0] == "y" else "[0-9]{1,2}", fmt)
    return F.when(F.regexp_like(c, F.lit(rf"^{shape}\z")), F.try_to_timestamp(c, F.lit(fmt)))


def iso_timestamp(c: Column) -> Column:
    """ISO date or date-time text to a timestamp; unparseable text is NULL.

    A text has to begin with the date: a time alone would be taken as today's.
    """
    return F.when(F.regexp_like(c.cast("string"), F.lit("^[0-9]{4}-[0-9]{2}-[0-9]{2}")), F.try_to_timestamp(c))


def gazetteer_match(c: Column, names: Sequence[str] = presets.HANOI_DISTRICTS) -> Column:
    """The first name, in list order, whose lower case occurs in the lower-cased text."""
    low = F.lower(c)
    return F.coalesce(*[F.when(F.contains(low, F.lit(n.lower())), F.lit(n)) for n in names])


def floored_count(c: Column) -> Column:
    """A count read as a number, rounded down, as an int; unreadable is NULL."""
    return F.floor(c.try_cast("double")).try_cast("int")


def normalize_id(df: DataFrame, col: str = "id", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the id reduced to its digits."""
    return df.withColumn(out or col, normalized_id(F.col(col)))


def parse_quantity(df: DataFrame, col: str = "kilometers", out: str | None = None) -> DataFrame:
    """Parse a mileage text column into a bigint column."""
    return df.withColumn(out or col, quantity(F.col(col)))


def parse_local_date(df: DataFrame, col: str = "published_date",
                     fmt: str = presets.PUBLISHED_DATE_FORMAT, out: str | None = None) -> DataFrame:
    """Parse a day-first date column with pattern ``fmt``."""
    return df.withColumn(out or col, local_date(F.col(col), fmt))


def parse_timestamps(df: DataFrame, cols: Iterable[str] = ("updated_at", "deleted_at")) -> DataFrame:
    """Parse ISO date columns into timestamps."""
    return df.withColumns({c: iso_timestamp(F.col(c)) for c in cols})


def match_gazetteer(df: DataFrame, col: str = "address", out: str = "district",
                    names: Sequence[str] = presets.HANOI_DISTRICTS) -> DataFrame:
    """Add the first gazetteer name found in ``col`` (NULL when none)."""
    return df.withColumn(out, gazetteer_match(F.col(col), names))


def safe_cast(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast columns to the given types; values that do not fit become NULL."""
    types = types or {"year": "int", "price": "bigint"}
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def floor_counts(df: DataFrame, cols: Iterable[str] = ("seats", "doors")) -> DataFrame:
    """Round count columns down to whole ints."""
    return df.withColumns({c: floored_count(F.col(c)) for c in cols})


def sentinel_nulled(df: DataFrame, token: str = presets.SENTINEL, skip: Sequence[str] = ()) -> list[Column]:
    """Every column of ``df``; string ones with ``token`` turned into NULL (``skip`` left as is)."""
    return [
        F.nullif(F.col(f.name), F.lit(token)).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in skip else F.col(f.name)
        for f in df.schema.fields
    ]


def nullify_sentinel(df: DataFrame, token: str = presets.SENTINEL) -> DataFrame:
    """In every string column, a value exactly equal to ``token`` becomes NULL."""
    return df.select(*sentinel_nulled(df, token))


def dedupe_by_key(df: DataFrame, key: str = "id", latest: str = "updated_at",
                  tie_break: str = "href", count_as: str | None = None) -> DataFrame:
    """Keep one row per ``key``: latest ``latest``, then smallest ``tie_break``, NULLs last.

    Rows still tied are settled by the remaining columns, so the result is
    deterministic.  NULL keys form one group.  The choice is a ``min``
    aggregation over an ordering struct rather than a window, so each map
    task first reduces its rows to one per key: a key that holds a large
    share of the rows never lands whole in one task.  ``count_as`` adds the
    number of rows of each key.
    """
    others = [c for c in df.columns if c != key]
    order = F.struct(
        F.col(latest).isNull().alias("_l_null"),
        (-F.unix_micros(F.col(latest).cast("timestamp"))).alias("_l_desc"),
        F.col(tie_break).isNull().alias("_t_null"),
        F.col(tie_break).alias("_t"),
        F.struct(*others).alias("_row"),
    )
    aggs = [F.min(order).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    kept = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_best._row.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return kept.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def clean_record_columns(raw: DataFrame, fmt: str = presets.PUBLISHED_DATE_FORMAT,
                         districts: Sequence[str] = presets.HANOI_DISTRICTS, keep: Sequence[str] = ()) -> DataFrame:
    """The per-row cleaning steps, in one projection; 21 columns in, 22 out.

    Ids to digits, mileage to a number, dates to timestamps, district from
    the raw address, year and price cast, seat and door counts floored;
    then every string column equal to the placeholder becomes NULL.
    ``keep`` columns (a request key, say) pass through first, untouched.
    """
    c = F.col
    typed = raw.select(
        *keep,
        normalized_id(c("id")).alias("id"),
        c("href"),
        c("price").try_cast("bigint").alias("price"),
        c("brand"), c("name_car"),
        c("year").try_cast("int").alias("year"),
        c("status"),
        quantity(c("kilometers")).alias("kilometers"),
        c("origin"), c("type_car"), c("gear"), c("engine"), c("color"), c("interior_color"),
        floored_count(c("seats")).alias("seats"),
        floored_count(c("doors")).alias("doors"),
        c("transmission"), c("address"),
        local_date(c("published_date"), fmt).alias("published_date"),
        iso_timestamp(c("updated_at")).alias("updated_at"),
        iso_timestamp(c("deleted_at")).alias("deleted_at"),
        gazetteer_match(c("address"), districts).alias("district"),
    )
    return typed.select(*sentinel_nulled(typed, skip=keep)).select(*keep, *WAREHOUSE_COLUMNS)


def clean_listings(raw: DataFrame, fmt: str = presets.PUBLISHED_DATE_FORMAT,
                   districts: Sequence[str] = presets.HANOI_DISTRICTS) -> DataFrame:
    """Raw listing state to the warehouse: clean each row, then one row per cleaned id.

    Soft-deleted rows stay; NULL ids form one group and '' another.
    """
    return dedupe_by_key(clean_record_columns(raw, fmt, districts))
