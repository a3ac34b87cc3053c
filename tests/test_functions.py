"""The column expressions, on the values where a near miss would differ."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions import blocks, csv_fields, numbers, times, vectors
from tests.support import create_df


def evaluate(spark, kind, cases, expression):
    """The results, in order, of an expression that takes the name of a column of the cases."""
    rows = create_df(spark, list(enumerate(cases)), f"n int, x {kind}")
    return rows.orderBy("n").select(expression("x")).toArrow().column(0).to_pylist()


def test_rates_round_like_numpy(spark):
    ratios = [1 / 32, 17 / 800, *(n / 1600 for n in range(1600))]
    rounded = evaluate(
        spark, "double", ratios, lambda name: numbers.round_scaled(F.col(name))
    )
    assert rounded[:2] == [0.0312, 0.0213]
    assert rounded == np.round(ratios, 4).tolist()


def test_stable_hash_is_the_md5_prefix_of_seed_and_keys(spark):
    pair = create_df(spark, [(7, 29)], "a long, b long")
    assert pair.select(numbers.stable_hash(42, "a", "b")).first()[0] == 3188206327


def test_calendar_parts_are_utc_also_before_1970_and_in_a_summer_time_gap(spark):
    def parts(name):
        millis = times.valid_ms(name)
        converters = (times.to_time, times.to_date, times.to_hour, times.to_weekday)
        return F.struct(
            *(convert(millis).alias(convert.__name__) for convert in converters)
        )

    in_the_gap = datetime(2025, 3, 9, 2, 30)
    results = evaluate(
        spark, "long", [-1, times.epoch_ms(in_the_gap), 2**63 - 1, None], parts
    )
    assert [tuple(result.values()) for result in results] == [
        (
            datetime(1969, 12, 31, 23, 59, 59, 999_000),
            date(1969, 12, 31),
            23,
            "Wednesday",
        ),
        (in_the_gap, date(2025, 3, 9), 2, "Sunday"),
        (None,) * 4,
        (None,) * 4,
    ]


def test_run_ids_are_utc():
    assert times.run_id(
        datetime(2025, 7, 1, 5, tzinfo=timezone(timedelta(hours=2)))
    ) == ("20250701_030000")


def test_integers_are_plain_digits_within_64_bits(spark):
    cases = {"12": 12, "12.0": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        [" 1", "1 ", "+1", "1.5", "1.00", "1e3", "-", "٣", str(2**63)]
    )
    cases |= dict.fromkeys(
        [".0", "-.0", "1 .0", "1.0.0", "1.", ".5", "1\x7f", "\x7f1", "1L"]
    )
    assert evaluate(spark, "string", cases, csv_fields.to_integer) == list(
        cases.values()
    )


def test_fields_are_unquoted_but_never_trimmed(spark):
    line = 'a, b ,"c,""d""",NA,"NULL",na,"",'
    (fields,) = evaluate(spark, "string", [line], csv_fields.split_fields)
    texts = evaluate(spark, "string", fields, csv_fields.field_text)
    assert texts == ["a", " b ", 'c,"d"', None, None, "na", None, None]


def test_broken_quoting_is_found_even_in_very_long_lines(spark):
    long_field = '"' + 'word "" ' * 50_000
    cases = {
        '"a",b': False,
        'a"b': True,
        '"a"b': True,
        long_field: True,
        long_field + '"': False,
    }
    assert evaluate(spark, "string", cases, csv_fields.breaks_quoting) == list(
        cases.values()
    )


def test_a_zero_vector_has_no_direction(spark):
    units = evaluate(spark, "array<double>", [[3.0, -4.0], [0.0, 0.0]], vectors.unit)
    assert units == [[0.6, -0.8], [None, None]]


@given(st.integers(1, 40), st.integers(1, 6), st.integers(0, 39))
def test_packing_is_a_round_trip(rows, width, skipped):
    matrix = np.random.default_rng(rows).normal(size=(rows, width))
    packed = blocks.pack_vectors(np.arange(rows), matrix).slice(skipped % rows)
    assert np.array_equal(
        blocks.unpack_vectors(packed["vector"], width), matrix[skipped % rows :]
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 8), st.integers(0, 5), st.integers(-3, 3)), min_size=1
    )
)
def test_weighted_sums_equal_the_dense_product(cells):
    targets, sources, weights = np.array(cells).T
    targets = np.unique(targets, return_inverse=True)[1]
    dense = np.zeros((targets.max() + 1, 6))
    np.add.at(dense, (targets, sources), weights)
    block = np.arange(18.0).reshape(6, 3)
    assert np.allclose(
        blocks.sparse_dense_matmul(targets, sources, weights, block), dense @ block
    )


def test_a_very_long_sum_stays_accurate_in_single_precision():
    zeros = np.zeros(1_000_000, dtype=int)
    tenth = np.full((1, 4), 0.1, dtype=np.float32)
    assert np.allclose(
        blocks.sparse_dense_matmul(zeros, zeros, zeros + 1, tenth), 100_000, rtol=2e-5
    )
