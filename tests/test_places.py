"""Tests for fuzzy matching of place names. All names are synthetic."""

from collections import Counter

from orderline.analytics.queries import place_name_matching
from orderline.operators.places import match_places
from tests.builders import fact, line
from tests.comparison import assert_same_rows, fetch_sql_rows

CANONICAL_PLACE = ("Névada", "Müllford")

# Maps each (state, city, postal code) variant to its expected canonical place.
SPELLING_VARIANTS = {
    ("NÉVADA", " MÜLLFORD ", "01234"): CANONICAL_PLACE,
    ("Nevada ", "Müllford, Old Town", None): CANONICAL_PLACE,
    ("Névada", "Müllford\nRear entrance", "99999"): CANONICAL_PLACE,
    ("Névada", 'Müllford (ask for "Sam")', "01234"): CANONICAL_PLACE,
    ("Névada", "Mullford", "1234.0"): CANONICAL_PLACE,
    ("Névada", "Müllfort", "01234"): CANONICAL_PLACE,
    ("Névada", "Millford", "05678"): ("Névada", "Millford"),
    ("Névada", "Wick-on-Sea", "01234"): ("Névada", "Wick-on-Sea"),
    ("Utha", "Müllford", "01234"): ("Utha", "Müllford"),
    (None, "", None): (None, None),
}


def test_merges_spelling_variants_but_not_distinct_places(spark):
    places = [*SPELLING_VARIANTS, *[(*CANONICAL_PLACE, "01234")] * 8]
    rows = [
        line(state=state, city=city, postal_code=code) for state, city, code in places
    ]
    matched = {row[:2]: row for row in match_places(fact(spark, rows)).collect()}
    assert {spelling: row[2:4] for spelling, row in matched.items()} == {
        CANONICAL_PLACE: CANONICAL_PLACE,
        **{spelling[:2]: place for spelling, place in SPELLING_VARIANTS.items()},
    }
    assert matched[CANONICAL_PLACE][4:] == (8, 8.0, 14, 14.0)


def test_every_line_belongs_to_exactly_one_place(spark, odd_dir):
    matched = place_name_matching(spark, odd_dir).collect()
    spelling_counts = fetch_sql_rows(
        odd_dir, "SELECT state, city, count(*) FROM fact_order_line GROUP BY ALL"
    )
    assert_same_rows(
        [(row.state, row.city, row.n_lines) for row in matched], spelling_counts
    )
    place_counts = Counter()
    for row in matched:
        place_counts[row.matched_state, row.matched_city] += row.n_lines
    assert all(
        row.place_lines == place_counts[row.matched_state, row.matched_city]
        for row in matched
    )
