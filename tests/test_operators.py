"""Tests comparing the generic operators with brute-force results across many partitions."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, permutations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from sluice.operators import measures, ordered, sets
from sluice.operators.aggregates import exact_percentiles
from sluice.operators.as_of import as_of_join
from sluice.operators.day_sets import pack_days, unpack_days
from sluice.operators.joins import block_join
from sluice.operators.ordered import SlicedWindows, Windows, apply_per_key
from sluice.operators.spelling import find_nearest_words
from tests.support import edit_distance, create_df, rows

pytestmark = pytest.mark.usefixtures("many_partitions")
parametrize_windows = pytest.mark.parametrize(
    "windows", [Windows("key"), SlicedWindows("key")]
)


@pytest.fixture
def series():
    """Return ordered values per key. A hot key spans most slices, shared with adjacent keys."""
    rng = Random(3)
    sizes = {"a": 1, "b": 7, "hot": 160, "x": 2, "y": 30}
    return {
        key: [rng.randint(-9, 40) for _ in range(size)] for key, size in sizes.items()
    }


@pytest.fixture
def points(spark, series):
    records = [
        (key, n, v)
        for key, values in series.items()
        for n, v in enumerate(values, start=1)
    ]
    Random(4).shuffle(records)
    return create_df(spark, "key string, n bigint, value bigint", records)


@parametrize_windows
def test_window_measures_are_correct_across_slices(series, points, windows):
    value_col = F.col("value")
    result_df = windows.scan(
        points,
        ["n"],
        number=measures.row_number(),
        running=measures.running_sum(value_col),
        highest=measures.running_max(value_col),
        everything=measures.total(value_col),
        before=measures.lag(value_col),
        after=measures.lead(value_col),
    )
    expected = [
        (key, n, v, n, running_sum, running_max, sum(values), prev_value, next_value)
        for key, values in series.items()
        for n, v, running_sum, running_max, prev_value, next_value in zip(
            range(1, len(values) + 1),
            values,
            accumulate(values),
            accumulate(values, max),
            [None, *values],
            [*values[1:], None],
        )
    ]
    assert rows(result_df) == expected


@parametrize_windows
@pytest.mark.parametrize("block_rows", [1, 6, 1000])
def test_trailing_measure_includes_rows_from_previous_block(
    monkeypatch, series, points, windows, block_rows
):
    monkeypatch.setattr(ordered, "TRAILING_BLOCK_ROWS", block_rows)
    last_four = measures.TrailingMeasure(
        lambda w: F.collect_list("value").over(w.rowsBetween(-4, -1)), 4
    )
    last_two_sum = measures.trailing_sum(F.col("value"), 2)
    assert rows(
        windows.scan(points, ["n"], earlier=last_four, recent=last_two_sum)
    ) == [
        (key, n + 1, value, values[:n][-4:], sum(values[:n][-2:]) if n else None)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]


def test_apply_per_key_slices_only_large_keys(series, points):
    def count_with_window_type(df, windows):
        return (
            df.groupBy("key").count().withColumn("kind", F.lit(type(windows).__name__))
        )

    assert rows(apply_per_key(points, ["key"], count_with_window_type)) == [
        (key, len(values), "SlicedWindows" if key in ("hot", "y") else "Windows")
        for key, values in series.items()
    ]


@parametrize_windows
def test_exact_percentiles(series, points, windows):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    assert rows(exact_percentiles(points, windows, "value", percentiles)) == [
        (
            key,
            *(
                sorted(values)[(len(values) * p + 99) // 100 - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in series.items()
    ]


def test_as_of_join_aggregates_history_up_to_each_lookup(spark, series, points):
    lookups = [
        (key, n) for key in [*series, "no history"] for n in (0, 1, 2, 2, 80, 500)
    ]
    lookups += [("hot", n) for n in range(200, 300)]
    lookups_df = create_df(spark, "key string, n bigint", lookups)
    history_df = points.withColumn("top", F.col("value"))
    running_measures = {"value": measures.running_sum, "top": measures.running_max}

    def compute_expected(key, n):
        values = series.get(key, [])[:n]
        return (sum(values), max(values)) if values else (None, None)

    assert rows(
        as_of_join(lookups_df, history_df, ["key"], "n", **running_measures)
    ) == [(*lookup, *compute_expected(*lookup)) for lookup in sorted(lookups)]


def test_pack_days_round_trip_returns_distinct_dates(spark):
    days = [
        date(1970, 1, 1) + timedelta(offset)
        for offset in (-65, -64, -1, 0, 63, 64, 20_000)
    ]
    records = [("a", day) for day in [*days, None, date.max]] * 2 + [("b", days[0])]
    dates_df = create_df(spark, "key string, day date", records)
    assert rows(unpack_days(pack_days(dates_df, "day", "key"), "day")) == rows(
        dates_df.distinct()
    )


def test_block_join_matches_plain_join(points):
    left = points.select("key", "value")
    right = points.filter("key > 'a'").select("key", "n")
    assert rows(block_join(left, right, "key", block_rows=16)) == rows(
        left.join(right, "key")
    )


def test_block_join_uses_requested_partition_count(points):
    left = points.select("key", "value")
    right = points.select("key", "n")
    joined_df = block_join(left, right, "key", block_rows=16, partitions=11)
    assert joined_df.rdd.getNumPartitions() == 11
    assert rows(joined_df) == rows(left.join(right, "key"))


def generate_random_sets(seed):
    """Generate variants of a few base sets, with duplicates, a frequent item and one large set."""
    rng = Random(seed)
    base_sets = [
        set(rng.sample(range(60), size)) for size in (1, 3, 4, 5, 8, 9, 14, 25)
    ]
    items_by_owner = {"long": set(range(300))}
    for index in range(120):
        toggled_items = set(rng.sample(range(60), rng.choice([0, 0, 1, 1, 2, 3])))
        frequent_items = {999} if rng.random() < 0.8 else set()
        items_by_owner[f"o{index:03d}"] = (
            rng.choice(base_sets) ^ toggled_items
        ) | frequent_items or {0}
    return items_by_owner


def create_membership_df(spark, items_by_owner):
    records = [
        (owner, str(item)) for owner, items in items_by_owner.items() for item in items
    ]
    return create_df(spark, "owner string, item string", records)


@pytest.mark.parametrize(("seed", "threshold"), [(1, "0.8"), (2, "0.5"), (3, "1")])
def test_find_similar_sets_matches_brute_force_jaccard(spark, seed, threshold):
    items_by_owner = generate_random_sets(seed)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(items_by_owner.items()), 2)
        if min(len(x), len(y)) >= 2
        and Fraction(len(x & y), len(x | y)) >= Fraction(threshold)
    ]
    assert (
        rows(
            sets.find_similar_sets(
                create_membership_df(spark, items_by_owner), float(threshold), 2
            )
        )
        == expected
    )


@pytest.mark.parametrize(("seed", "threshold"), [(1, "0.75"), (2, "0.3"), (3, "1")])
def test_association_rules_match_brute_force(spark, seed, threshold):
    items_by_owner = generate_random_sets(seed)
    item_counts = Counter(item for items in items_by_owner.values() for item in items)
    pair_counts = Counter(
        pair for items in items_by_owner.values() for pair in permutations(items, 2)
    )
    expected = sorted(
        (
            str(a),
            str(b),
            n,
            n / item_counts[a],
            n / item_counts[a] / (item_counts[b] / len(items_by_owner)),
        )
        for (a, b), n in pair_counts.items()
        if n >= 3 and Fraction(n, item_counts[a]) >= Fraction(threshold)
    )
    assert (
        rows(
            sets.association_rules(
                create_membership_df(spark, items_by_owner), 3, float(threshold)
            )
        )
        == expected
    )


def test_association_rules_pair_join_uses_only_bigint_columns(spark, monkeypatch):
    join_dtypes = set()

    def block_join_spy(left, right, *args, **kwargs):
        join_dtypes.update(dtype for _, dtype in left.dtypes + right.dtypes)
        return block_join(left, right, *args, **kwargs)

    monkeypatch.setattr(sets, "block_join", block_join_spy)
    membership_df = create_membership_df(spark, {owner: "ab" for owner in "xyz"})
    assert sets.association_rules(membership_df, 3, 0.75).count() == 2
    assert join_dtypes == {"bigint"}


def test_find_nearest_words_matches_brute_force_on_all_short_words(spark):
    alphabet = "a\U0001f600é"
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product(alphabet, repeat=size)
    ]
    vocabulary = {
        word: f"{999 - n}" for n, word in enumerate(Random(5).sample(words, 12))
    }
    closest = {
        w: min((edit_distance(w, k), label) for k, label in vocabulary.items())
        for w in words
    }
    result_df = find_nearest_words(
        create_df(spark, "word string", [(word,) for word in words]),
        create_df(spark, "word string, label string", vocabulary.items()),
    )
    assert rows(result_df) == sorted(
        (word, *best) for word, best in closest.items() if best[0] <= 1
    )
