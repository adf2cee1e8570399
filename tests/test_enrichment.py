"""Tests for tail number, ICAO address and distance enrichment. Malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from skyledger.functions import registration
from skyledger.operators.enrichment import (
    with_icao_address,
    with_receiver_distance,
    with_tail_number,
)

ISSUED_REGISTRATIONS = {
    "A00001": "N1",
    "A00002": "N1A",
    "A00003": "N1AA",
    "A0001A": "N1AZ",
    "A0001B": "N1B",
    "A00259": "N1ZZ",
    "A0025A": "N10",
    "A004B3": "N100",
    "A0070C": "N1000",
    "A0070D": "N1000A",
    "A00724": "N1000Z",
    "A00725": "N10000",
    "A0072E": "N10009",
    "A0072F": "N1001",
    "A05ED9": "N123AB",
    "a061d9": "N12345",
    "A18D50": "N2",
    "ADF7C7": "N99999",
}
UNISSUED_REGISTRATIONS = {
    "A00000": "N",
    "ADF7C8": "N10",
    "AE0000": "N10008W",
    "AFFFFF": "N113XD",
}
NON_US_HEX_IDENTS = [
    None,
    "",
    "7C0001",
    "B00000",
    "A0001",
    "A000001",
    "0A00001",
    "A0000G",
    "~A00001",
]
NON_US_HEX_IDENTS += [
    " A0001",
    "A0001 ",
    "A00001 ",
    "A00001\n",
    "-A0001",
    "+A0001",
    "A0000１",
    "Ａ00001",
]
MALFORMED_REGISTRATIONS = [
    None,
    "",
    "n1",
    "N1I",
    "G1",
    "N123456",
    "N1ABC",
    "N1A2",
    "NA",
    "N09",
    "N1234AB",
]
MALFORMED_REGISTRATIONS += ["N1 ", "N-1", "N1\n", "N１"]


def apply_conversion(spark, values, convert):
    input_df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(convert(input_df).collect())


@pytest.mark.parametrize("strict", [False, True])
def test_address_to_tail_number(spark, strict):
    expected_unissued = (
        dict.fromkeys(UNISSUED_REGISTRATIONS) if strict else UNISSUED_REGISTRATIONS
    )
    expected = (
        ISSUED_REGISTRATIONS | expected_unissued | dict.fromkeys(NON_US_HEX_IDENTS)
    )
    assert (
        apply_conversion(
            spark, expected, lambda df: with_tail_number(df, "text", strict)
        )
        == expected
    )


def test_tail_number_to_address(spark):
    expected = {tail: address.lower() for address, tail in ISSUED_REGISTRATIONS.items()}
    expected |= {"N": "a00000"} | dict.fromkeys(MALFORMED_REGISTRATIONS)
    assert (
        apply_conversion(spark, expected, lambda df: with_icao_address(df, "text"))
        == expected
    )


def test_addresses_decode_in_lexicographic_order_and_round_trip(spark):
    addresses_df = spark.range(0xA00000, 0xB00000).select(
        lower(F.hex("id")).alias("hex_ident")
    )
    table = (
        with_icao_address(with_tail_number(addresses_df), "n_num")
        .withColumn("decodable", registration.is_decodable_tail("n_num"))
        .toArrow()
    )
    assert all(table["decodable"].to_pylist())
    issued = table.slice(1, 915_399)
    assert issued["icao_address"].to_pylist() == issued["hex_ident"].to_pylist()
    digits_last = str.maketrans("0123456789", "abcdefghij")
    sort_keys = [tail.translate(digits_last) for tail in issued["n_num"].to_pylist()]
    assert sort_keys == sorted(set(sort_keys))


@pytest.mark.parametrize(
    ("lat", "lon", "nm", "miles"),
    [
        (40.0, -105.0, 0.0, 0.0),
        (41.0, -105.0, 60.0405, 69.0934),
        (41.0, 255.0, 60.0405, 69.0934),
        (140.0, 75.0, 0.0, 0.0),
        (-33.9, 151.2, 7245.4314, 8337.8935),
        (-40.0, 75.0, 10807.2972, 12436.8155),
        (None, -105.0, None, None),
        (41.0, None, None, None),
        (float("nan"), 0.0, None, None),
        (0.0, float("-inf"), None, None),
    ],
)
def test_distance_from_receiver(spark, lat, lon, nm, miles):
    position_df = spark.range(1).select(lit(lat).alias("lat"), lit(lon).alias("lon"))
    row = with_receiver_distance(position_df, 40, -105).first()
    assert (row.distance_nm, row.distance_miles) == pytest.approx((nm, miles), abs=1e-3)
