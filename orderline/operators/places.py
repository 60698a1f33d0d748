"""Fuzzy matching of city and state spellings to canonical places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    levenshtein,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    trim,
    upper,
)

from orderline.functions import amounts
from orderline.functions.text import null_if_empty, strip
from orderline.operators.joins import join_lookup
from orderline.operators.repairs import repair_postal_code
from orderline.workspace import materialize

# Accented lower-case Latin letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"

# Captures the name before any district suffix or delivery note.
_BEFORE_NOTE_PATTERN = r"(?U)\A\s*+((?:(?!\s[-–]\s)[^,;(\r\n])*+)"

# A near match is a typo only if the most common name is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 4


def _clean_name(column: str) -> Column:
    """Strip trailing notes and extra whitespace from a name. Null becomes an empty string."""
    name = regexp_replace(
        regexp_extract(column, _BEFORE_NOTE_PATTERN, 1), r"(?U)\s++", " "
    )
    return coalesce(strip(name), lit(""))


def _normalize_name(column: str) -> Column:
    """Case-fold a name and collapse punctuation and whitespace into single spaces."""
    return trim(regexp_replace(lower(upper(column)), r"[\s.'’\"-]++", " "))


def _strip_accents(column: Column | str) -> Column:
    return translate(column, _ACCENTED_CHARS, _UNACCENTED_CHARS)


def _get_mode_per_group(
    df: DataFrame, keys: list[str], column: str, output_column: str
) -> DataFrame:
    """Return each group's mode of ``column``, weighted by ``n_lines``. Ties take the lowest value."""
    counts = df.groupBy(*keys, column).agg(F.sum("n_lines").alias("n_lines"))
    mode = min_by(column, struct(-col("n_lines"), column))
    return counts.groupBy(*keys).agg(mode.alias(output_column))


def _build_typo_mapping(spellings: DataFrame) -> DataFrame:
    """Map misspelled city names to the ``place_key`` of the most common name in their postal code.

    Each name is compared with a single candidate rather than every name in its state. Similar
    names with different postal codes are treated as different towns and are not merged.
    """
    city_keys = ["state_key", "city_key"]
    valid_spellings = spellings.filter(
        col("code").isNotNull() & (col("city_key") != "")
    )
    line_counts = valid_spellings.groupBy(*city_keys).agg(
        F.sum("n_lines").alias("n_lines")
    )
    names = materialize(
        _get_mode_per_group(valid_spellings, city_keys, "code", "code").join(
            line_counts, city_keys
        )
    )
    canonical_names = names.groupBy("state_key", "code").agg(
        min_by("city_key", struct(-col("n_lines"), "city_key")).alias("place_key"),
        F.max("n_lines").alias("usual_lines"),
    )
    distance = levenshtein(
        _strip_accents("city_key"), _strip_accents("place_key"), threshold=1
    )
    is_rare = col("n_lines") * TYPO_FREQUENCY_RATIO <= col("usual_lines")
    return (
        names.join(canonical_names, ["state_key", "code"])
        .filter((distance == 0) | ((distance == 1) & is_rare))
        .select(*city_keys, "place_key")
    )


def match_places(lines: DataFrame) -> DataFrame:
    """Map each state and city spelling to a canonical place, with totals per spelling and place.

    Spellings are merged if they differ in case, spacing, punctuation or a trailing note, or if they
    share their most common postal code and differ in accents or by one rare typo. Each place uses
    its most common spelling. Identical city names in different states are not merged.
    """
    spellings = materialize(
        lines.groupBy("state", "city", "postal_code")
        .agg(count("*").alias("n_lines"), amounts.subtotal("sales").alias("sales"))
        .withColumns(
            {"state_name": _clean_name("state"), "city_name": _clean_name("city")}
        )
        .withColumns(
            {
                "state_key": _strip_accents(_normalize_name("state_name")),
                "city_key": _normalize_name("city_name"),
                "code": left(repair_postal_code("postal_code"), lit(5)),
            }
        )
    )
    corrected = join_lookup(
        spellings, _build_typo_mapping(spellings), ["state_key", "city_key"]
    )
    resolved = materialize(
        corrected.withColumn("place_key", coalesce("place_key", "city_key"))
    )

    def build_totals(lines_alias: str, sales_alias: str) -> list[Column]:
        return [
            F.sum("n_lines").alias(lines_alias),
            amounts.total("sales").alias(sales_alias),
        ]

    place_keys = ["state_key", "place_key"]
    places = resolved.groupBy(*place_keys).agg(
        *build_totals("place_lines", "place_sales")
    )
    places = places.join(
        _get_mode_per_group(resolved, place_keys, "city_name", "matched_city"),
        place_keys,
    )
    states = _get_mode_per_group(resolved, ["state_key"], "state_name", "matched_state")
    spelling_totals = resolved.groupBy("state", "city", *place_keys).agg(
        *build_totals("n_lines", "total_sales")
    )
    return join_lookup(
        spelling_totals, join_lookup(places, states, ["state_key"]), place_keys
    ).select(
        "state",
        "city",
        null_if_empty("matched_state").alias("matched_state"),
        null_if_empty("matched_city").alias("matched_city"),
        "n_lines",
        "total_sales",
        "place_lines",
        "place_sales",
    )
