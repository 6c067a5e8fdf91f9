"""Odd payloads, all made up for these tests, and the reason each is set aside for."""

from aircast.sources import payloads as P

NOT_JSON = ["", " ", "{", '{"list": [1', "limit reached", '{"list": []} and more', '{"list": []},{"list": []}',
            '{"list": []}] [', '{"list": []}} {', '1,"a":2']
OTHER_JSON = ["[]", "123", "null", '"x"', "{}", '{"message": "slow down"}', '[{"list": [{"dt": 1}], "hourly": {}}]',
              ' {"list": null, "hourly": null} ']


def _reasons(spark, status, payloads):
    frame = spark.createDataFrame([("S", n, p) for n, p in enumerate(payloads)],
                                  "series_id string, arrival_seq long, payload string")
    return [r.reason for r in status(frame).orderBy("arrival_seq").collect()]


def test_reasons_of_pollution_payloads(spark):
    usable = ['{"list": [{"dt": 1}]}', ' {"list": [{"dt": null}], "more": [1, {"a": "}"}]}\n',
              '{"list": [{"dt": 1, "components": {"pm10": NaN, "co":NaN}}], "more": [NaN,NaN]}']
    got = _reasons(spark, P.pollution_status, [None, *NOT_JSON, *OTHER_JSON, '{"list": []}', *usable])
    assert got == ["missing", *["malformed"] * len(NOT_JSON), *["no_list"] * len(OTHER_JSON), "empty_list", None, None, None]


def test_reasons_of_weather_payloads(spark):
    hours = '{"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [1], "relative_humidity_2m": [2], ' \
            '"wind_speed_10m": [3], "precipitation": [%s]}}'
    got = _reasons(spark, P.weather_status, [None, *NOT_JSON, *OTHER_JSON, hours % "", hours % "4", hours % "4" + "]"])
    assert got == ["missing", *["malformed"] * len(NOT_JSON), *["no_hourly"] * len(OTHER_JSON), "ragged", None, "malformed"]
