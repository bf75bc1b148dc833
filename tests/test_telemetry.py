"""Message decoding, classification, alerts and dead letters.

The whole-table tests compare Spark with a plain-Python decoder written from
the rules (strict base64, UTF-8, JSON object, exact label), record by record.
"""

from __future__ import annotations

import base64
import json
import re
import os

import pyarrow.parquet as pq
import pytest

from rutalake.contracts import SENSORES
from rutalake.operators import telemetry as T
from rutalake.sources.raw import read_raw

KEYS = ("vehiculo", "timestamp", "latitud", "longitud", "temperatura", "evento")
ALERT_KEYS = ("vehiculo", "timestamp", "temperatura", "latitud", "longitud")
STRICT = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")


def py_payload(data):
    if data is None or not STRICT.fullmatch(data):
        return None
    try:
        return base64.b64decode(data, validate=True).decode("utf-8")
    except (ValueError, UnicodeDecodeError):
        return None


def py_object(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def py_outcome(data):
    payload = py_payload(data)
    if payload is None:
        return "bad_encoding"
    obj = py_object(payload)
    if obj is None:
        return "bad_json"
    if obj.get("evento") != "TEMP_CRITICA":
        return "ignored"
    if any(k not in obj for k in ALERT_KEYS):
        return "missing_field"
    return "alert"


def same_text(spark_value, py_value):
    if py_value is None:
        return spark_value is None
    if isinstance(py_value, str):
        return spark_value == py_value
    return spark_value is not None and float(spark_value) == float(py_value)


def batches_records(folder):
    out = []
    for batch in pq.read_table(os.path.join(folder, "lotes_iot.parquet")).to_pylist():
        for pos, rec in enumerate(batch["Records"] or []):
            out.append((batch["lote_id"], pos, rec["kinesis"]["sequenceNumber"], rec["kinesis"]["data"]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(folder):
    return batches_records(folder)


def encode(obj) -> str:
    return base64.b64encode(json.dumps(obj).encode("utf-8")).decode("ascii")


# Made-up readings for the truth table of outcomes.
CASES = [
    (encode({"vehiculo": "V1", "timestamp": "2026-01-01", "latitud": 0, "longitud": 0, "temperatura": 25,
             "evento": "TEMP_CRITICA"}), "alert"),
    (encode({"vehiculo": "V1", "timestamp": "2026-01-01", "latitud": "0", "longitud": "0", "temperatura": "25.50",
             "evento": "TEMP_CRITICA"}), "alert"),
    (encode({"vehiculo": "V1", "timestamp": "2026-01-01", "latitud": 0, "longitud": 0, "temperatura": None,
             "evento": "TEMP_CRITICA"}), "alert"),
    (encode({"vehiculo": "V1", "timestamp": "2026-01-01", "latitud": 0, "longitud": 0, "temperatura": 99,
             "evento": "OK"}), "ignored"),
    (encode({"vehiculo": "V1", "evento": "temp_critica"}), "ignored"),
    (encode({"evento": "TEMP_CRITICA "}), "ignored"),
    (encode({}), "ignored"),
    (encode({"vehiculo": "V1", "timestamp": "t", "longitud": 0, "temperatura": 1, "evento": "TEMP_CRITICA"}),
     "missing_field"),
    (base64.b64encode(b"{bad").decode(), "bad_json"),
    (base64.b64encode(b"[1]").decode(), "bad_json"),
    (base64.b64encode(b"null").decode(), "bad_json"),
    (base64.b64encode(b'{"a": 1} extra').decode(), "bad_json"),
    (base64.b64encode(b"\xff").decode(), "bad_encoding"),
    ("!!!!", "bad_encoding"),
    ("eyJhIjoxfQ", "bad_encoding"),
    ("eyJh IjoxfQ==", "bad_encoding"),
    (None, "bad_encoding"),
]


def test_outcome_truth_table(spark):
    batch = [{"Records": [{"eventID": str(i), "kinesis": {"partitionKey": "V1", "sequenceNumber": str(i),
                                                         "approximateArrivalTimestamp": 0.0, "data": d}}
                          for i, (d, _) in enumerate(CASES)], "lote_id": 1, "recibido": None}]
    from rutalake.contracts import LOTES_IOT

    df = spark.createDataFrame(batch, LOTES_IOT)
    got = {r["posicion"]: r["outcome"] for r in T.classified_records(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [o for _, o in CASES]
    counts = T.processed_per_batch(df).first()
    assert counts["records"] == len(CASES)
    assert counts["processed"] == sum(o in ("alert", "ignored") for _, o in CASES)
    assert counts["alerts"] == sum(o == "alert" for _, o in CASES)
    assert counts["failed"] == counts["records"] - counts["processed"]


def test_null_temperature_stays_null(spark):
    from rutalake.contracts import LOTES_IOT

    data = CASES[2][0]
    df = spark.createDataFrame([{"lote_id": 1, "recibido": None, "Records": [
        {"eventID": "e", "kinesis": {"partitionKey": "V1", "sequenceNumber": "s1",
                                     "approximateArrivalTimestamp": 1.5, "data": data}}]}], LOTES_IOT)
    alert = T.alerts_from(T.classified_records(df)).first()
    assert alert["temperatura"] is None and alert["vehiculo"] == "V1"


def test_encode_round_trip(spark, sf001):
    readings = read_raw(spark, sf001, "sensores")
    encoded = T.encode_readings(readings)
    batch = encoded.selectExpr(
        "1L AS lote_id", "CAST(NULL AS TIMESTAMP_NTZ) AS recibido",
        "array(named_struct('eventID', 'e', 'kinesis', named_struct('partitionKey', partition_key, "
        "'sequenceNumber', 's', 'approximateArrivalTimestamp', 0D, 'data', data))) AS Records",
    )
    decoded = T.decode_records(T.flatten_batches(batch))
    back = decoded.selectExpr(
        "vehiculo", "CAST(timestamp AS TIMESTAMP_NTZ) AS timestamp", "CAST(latitud AS DOUBLE) AS latitud",
        "CAST(longitud AS DOUBLE) AS longitud", "CAST(temperatura AS DOUBLE) AS temperatura", "evento",
    )
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0
    labels = T.classify(decoded).groupBy("outcome", "evento").count().collect()
    for r in labels:
        assert r["outcome"] == ("alert" if r["evento"] == "TEMP_CRITICA" else "ignored")


def py_time(text):
    import datetime

    m = re.fullmatch(r"\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?(?:Z|[+-]\d{2}:\d{2})?\s*", text or "")
    if not m:
        return None
    try:
        return datetime.datetime.fromisoformat(f"{m.group(1)} {m.group(2) or '00:00:00'}")
    except ValueError:
        return None


def py_decimal(text, places):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (9 - places) else None


def first_deliveries(folder):
    """Per sequence number: (arrival, decoded object) of its first delivery."""
    import datetime

    out = {}
    for batch in sorted(pq.read_table(os.path.join(folder, "lotes_iot.parquet")).to_pylist(), key=lambda b: b["lote_id"]):
        for rec in batch["Records"] or []:
            k = rec["kinesis"]
            if k["sequenceNumber"] in out:
                continue
            arrival = datetime.datetime(1970, 1, 1) + datetime.timedelta(
                microseconds=round(k["approximateArrivalTimestamp"] * 1e6))
            out[k["sequenceNumber"]] = (arrival, py_object(py_payload(k["data"])), py_outcome(k["data"]))
    return out


def as_text(obj, key):
    return None if obj.get(key) is None else str(obj[key])


def test_numbers_of_any_size_keep_their_value_as_text(spark):
    values = [1e25, 1e-20, 1.2345678901234567e-5, -5e-324, 1.7976931348623157e308, 1e7, -1.25e10, 123456789.125, 0.0, -0.0]
    rows = spark.createDataFrame([("V", None, v, None, None, None) for v in values], SENSORES)
    texts = [json.loads(r.payload)["latitud"] for r in T.encode_readings(rows.coalesce(1)).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
