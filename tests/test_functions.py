from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerlens.errors import AnalysisError
from ledgerlens.functions.arrays import take_last, pad_left
from ledgerlens.functions.numbers import (
    MAX_AMOUNT,
    clip,
    round_money,
    safe_log10,
    sum_money,
)
from ledgerlens.functions.parsing import (
    csv_fields,
    parse_customer_id,
    parse_number,
    parse_timestamp,
)
from ledgerlens.functions.text import WHITE_SPACE, drop_invalid_utf8, normalize_text
from ledgerlens.session import create_local_df
from tests import brute_force

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_local_df(spark, zip(values), f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def random_texts(fragments: list, n: int, fragment_limit: int) -> list:
    rng = np.random.default_rng(0)
    sampled_indices = (
        rng.integers(len(fragments), size=rng.integers(fragment_limit))
        for _ in range(n)
    )
    return [
        fragments[0][:0].join(fragments[i] for i in indices)
        for indices in sampled_indices
    ]


def test_customer_ids_are_rounded_exactly(apply):
    cases = {
        "12.5": 12,
        "13.5": 14,
        "-12.5": -12,
        "007.0": 7,
        "1.2E+3": 1200,
        "\t+7.\xa0": 7,
        ".5": 0,
        "0.51": 1,
        "12.50000000000000000000000000000000000000001": 13,
        "13.49999999999999999999999999999999999999999": 13,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        "9223372036854775807.5": None,
        "-9223372036854775808.5": -(2**63),
        "0e99999999999999999999": 0,
        "1e99999999999999999999": None,
        "1e-99999999999999999999": 0,
        "0." + "0" * 60 + "42e62": 42,
        "12d": None,
        "WALKIN-17": None,
        "\u0661\u0662": None,
        "": None,
        None: None,
    }
    assert apply(parse_customer_id, cases) == list(cases.values())


def test_number_parsing_matches_decimal_arithmetic(apply):
    texts = random_texts([*"0015599..eE+- ", "000000000", "123456789", "f"], 4000, 9)
    texts = [text for text in texts if len(text.lower().partition("e")[2]) < 12]
    texts += ["NaN", "Infinity", "inf", "1e400", "-1e400", "1,5", "0x10", "3 pcs"]
    assert apply(parse_number, texts) == list(map(brute_force.number, texts))
    assert apply(parse_customer_id, texts) == list(map(brute_force.customer_id, texts))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_ignores_session_time_zone(apply, set_options, zone):
    set_options({"spark.sql.session.timeZone": zone})
    cases = {
        "2023-03-12 02:30": datetime(2023, 3, 12, 2, 30),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
        "\xa02024-02-29\t": datetime(2024, 2, 29),
        " 12/01/2023 09:05 ": datetime(2023, 12, 1, 9, 5),
        "2023-01-02T03:04:05.25": datetime(2023, 1, 2, 3, 4, 5, 250000),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2023-02-29",
        "27/11/2022 9:05",
        "2023-01-01 24:00",
        "2023-1-1",
        "2023-01-01 10:00:60",
        "2023-01-01T10:00Z",
        "2023-01-01 10:00 approx",
        "1/2/2023",
        "2023-01-01 10:00:00.1234567",
        "0000-01-01",
        "2023",
    ]
    assert apply(parse_timestamp, cases) == list(cases.values())
    assert set(apply(parse_timestamp, invalid_inputs)) == {None}


def test_normalize_text_trims_unicode_whitespace(apply):
    texts = random_texts([*WHITE_SPACE, *"aC~!\xe9\u200b" * 4], 1000, 6)
    assert apply(normalize_text, [*texts, None]) == [
        *(text.strip(WHITE_SPACE) for text in texts),
        "nan",
    ]


def test_only_invalid_utf8_bytes_are_dropped(apply):
    # Mix synthetic corrupt bytes with valid U+FFFD replacement characters, which must be kept.
    fragments = [b"a", b",", "\ufffd".encode(), "\xe9\u20ac\U0001f600".encode()]
    fragments += [
        bytes([byte])
        for byte in b"\xff\xef\xbf\xbd\xe2\x82\xed\xa0\xc0\xf0\x9f\xf4\x90"
    ]
    lines = random_texts(fragments, 5000, 8)
    decoded = apply(lambda raw: drop_invalid_utf8(raw.cast("string")), lines, "binary")
    assert decoded == [raw.decode(errors="ignore") for raw in lines]


@few_large_examples
@given(
    st.lists(
        st.lists(st.tuples(st.text('a ,"\\'), st.booleans()), min_size=1), min_size=20
    )
)
def test_csv_fields_round_trip_quoted_values(apply, records):
    def serialize_field(field, force_quotes):
        quoted = '"' + field.replace('"', '""') + '"'
        return quoted if force_quotes or set(field) & set(',"') else field

    lines = [
        ",".join(serialize_field(*field) for field in record) for record in records
    ]
    assert apply(csv_fields, lines) == [
        [field for field, _ in record] for record in records
    ]


def test_parses_very_long_csv_fields(apply):
    assert apply(csv_fields, ['1,"' + 'a"",' * 50_000 + '",']) == [
        ["1", 'a",' * 50_000, ""]
    ]


def test_round_money_matches_decimal_half_up(spark):
    rng = np.random.default_rng(0)
    pairs = [
        (int(q), Decimal(int(p)) / 100_000)
        for q, p in rng.integers(1, 30_000, (5000, 2))
    ]
    df = create_local_df(spark, [(q, float(p)) for q, p in pairs], "q bigint, p double")
    totals = [
        row[0] for row in df.select(round_money(F.col("q") * F.col("p"))).collect()
    ]
    assert totals == [
        float((q * p).quantize(Decimal("0.0001"), ROUND_HALF_UP)) for q, p in pairs
    ]


def test_money_sums_are_exact(spark):
    amounts = ["0.1", "0.2", "99999999999.9999", "-0.0003", "2.5", "0.5"] * 1000
    df = create_local_df(
        spark, [(float(amount),) for amount in amounts], "amount double"
    )
    (total,) = df.repartition(7).agg(sum_money(F.col("amount"))).first()
    assert total == sum(map(Decimal, amounts))


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e16, 1.0, 1.0, 1.0, 1.0], 10**16 + 4),
        ([2.0**70, 0.25, -(2.0**70), 2.0**27 + 0.5], Decimal(2**27) + Decimal("0.75")),
        ([1e35, float("inf"), float("nan"), None, 1.0], 2 * int(MAX_AMOUNT) + 1),
    ],
)
def test_large_amounts_sum_exactly_or_saturate(spark, amounts, total):
    for ordered_amounts in (amounts, amounts[::-1]):
        df = create_local_df(spark, zip(ordered_amounts), "amount double").coalesce(1)
        assert df.agg(sum_money(round_money(F.col("amount")))).first()[0] == total


def test_timestamp_parsing_uses_first_matching_format(apply):
    expected = {
        "3/4/2022 9:05": datetime(2022, 3, 4, 9, 5),
        "\xa027/11/2022 9:05 ": datetime(2022, 11, 27, 9, 5),
        "12/1/2010 08:26:00": datetime(2010, 12, 1, 8, 26),
        "01.02.2023": datetime(2023, 2, 1),
    } | dict.fromkeys(
        ["1.2.2023", "01x02x2023", "30/2/2022 9:05", "3/4/2022 24:00", "", None]
    )
    formats = ["M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "d/M/yyyy H:mm", "dd.MM.yyyy"]
    assert apply(lambda text: parse_timestamp(text, formats), expected) == list(
        expected.values()
    )
    for unsupported_format in ("yy-MM-dd", "HH:mm", "yyyy-MM-dd z"):
        with pytest.raises(AnalysisError, match="date format"):
            parse_timestamp(lit(""), [unsupported_format])


def test_safe_log10_and_clip_preserve_nulls(apply):
    floor = pytest.approx(-15.653560)
    assert apply(safe_log10, [100.0, 0.0, -1.0, None], "double") == [
        2.0,
        floor,
        floor,
        None,
    ]
    assert apply(lambda col: clip(col, 5.5, 0.0), [-1, 3, 9, None], "bigint") == [
        0.0,
        3.0,
        5.5,
        None,
    ]


def test_pad_left_and_take_last_keep_trailing_elements(apply):
    arrays = [[], [7], [1, 2, 3, 4]]
    padded = apply(lambda col: pad_left(col, 3), arrays, "array<int>")
    assert padded == [[0, 0, 0], [0, 0, 7], [2, 3, 4]]
    assert apply(lambda col: take_last(col, 3), arrays, "array<int>") == [
        [],
        [7],
        [2, 3, 4],
    ]
