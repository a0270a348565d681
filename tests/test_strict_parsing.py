"""Lines that are nearly well-formed (all made up for the test) are refused, and extreme values don't fail a job."""

from pyspark.sql import functions as F

from logloom.functions.numbers import strict_long
from logloom.functions.times import event_time
from logloom.operators.records import activity_fields, device_entries, order_fields, parse_order_json


def lines(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_only_single_json_objects_are_orders(spark):
    bad = ['{"id":2} trailing', '{"id":3}{"id":4}', '{"id":3},{"id":4}', "{'id':5}", '{"id":6', "[1]", "7", None]
    got = parse_order_json(lines(spark, '{"id":1}', *bad)).collect()
    assert [(r.line_id, r.id) for r in got] == [(0, 1)]


def test_a_final_line_break_is_no_part_of_a_number(spark):
    assert device_entries(lines(spark, "d|1x#u,5,6\r")).count() == 0
    assert [r[0] for r in lines(spark, "12", "12\n").orderBy("line_id").select(strict_long(F.col("value"))).collect()] == [12, None]


def test_second_sixty_is_no_time(spark):
    got = lines(spark, "20260302101559000", "20260302101560000", "2026-03-02 10:15:60000").orderBy("line_id").select(event_time(F.col("value")))
    assert [r[0] is None for r in got.collect()] == [False, True, True]


def test_json_members_as_text(spark):
    values = ['{"id":1,"money":12345678.9}', '{"id":2,"money":0.0001}', '{"id":3,"money":-7}', '{"id":4,"money":1e3}',
              '{"id":5,"money":"1E3"}', '{"id":6,"money":null}', '{"id":7.5,"money":"12\\n"}', '{"id":"8","money":1450}', '{"id":9},null']
    got = {r.line_id: (r.id, r.money, r.amount) for r in order_fields(lines(spark, *values)).collect()}
    first = min(got)
    assert [got.get(first + k) for k in range(9)] == [
        (1, "12345678.9", 12345678), (2, "0.0001", 0), (3, "-7", -7), (4, "1000", 1000), (5, "1E3", None), (6, None, None),
        (None, "12\n", None), (8, "1450", 1450), None]


def test_activity_with_an_actor_that_is_no_object(spark):
    rows = activity_fields(lines(spark, '{"id":1,"type":"a","actor":"x"}', '{"id":"2","type":"b","actor":[1]}',
                                 '{"id":3,"type":"c","actor":{"url":"u","login":"l"}}', "no")).orderBy("line_id").collect()
    assert [tuple(r)[1:] for r in rows] == [("1", "a", None, None), ("2", "b", None, None), ("3", "c", "u", "l"), (None,) * 4]


def test_the_last_value_of_a_repeated_name_counts(spark):
    got = parse_order_json(lines(spark, '{"id":1,"money":1,"money":2.5}', '{"id":2,"note":{"x":1,"x":2}}')).orderBy("line_id").collect()
    assert [(r.id, r.money) for r in got] == [(1, "2.5"), (2, None)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_numbers_lose_their_exponent(spark):
    written = {"1e40": "1" + "0" * 40, "-1.5e-25": "-0." + "0" * 24 + "15", "1.25e9": "1250000000", "123456.78e3": "123456780", "1.2345678912e8": "123456789.12",
               "0e5": "0", "-2e1": "-20", "2.5e0": "2.5", "1e7": "10000000", "5e-4": "0.0005"}
    got = parse_order_json(lines(spark, *[f'{{"id":1,"money":{n}}}' for n in written])).orderBy("line_id").collect()
    assert [r.money for r in got] == list(written.values())
