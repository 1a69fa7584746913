"""Synthetic input tables for the tests. All rows are generated, including the corrupt payloads."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskdesk import schemas

START_TIME = datetime(2025, 3, 10, tzinfo=UTC)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def make_timestamp(**elapsed) -> datetime:
    return START_TIME + timedelta(**elapsed)


def make_record(record_id, client_id=1, **overrides) -> dict:
    """Build a valid, scorable record, with optional field overrides."""
    return {
        "id": record_id,
        "age": 30 + record_id % 40,
        "gender": record_id % 2,
        "family_members": 2,
        "financial_education": 0.5,
        "risk_propensity": None,
        "income": 40.0,
        "wealth": 100.0,
        "income_investment": 1,
        "accumulation_investment": 0,
        "financial_status": None,
        "client_id": client_id,
        "inserted_at": START_TIME,
    } | overrides


def make_message(offset, record_id, client_id=1, sent_at=START_TIME) -> dict:
    payload = json.dumps({"id": record_id, "client_id": client_id}).encode()
    return {"msg_offset": offset, "payload": payload, "sent_at": sent_at}


def update(update_id, record_id, risk, issued_at=START_TIME) -> dict:
    return {
        "update_id": update_id,
        "id": record_id,
        "risk_propensity": risk,
        "income_investment": 1,
        "accumulation_investment": 1,
        "financial_status": risk,
        "issued_at": issued_at,
    }


def make_product(product_id, income, accumulation, risk) -> dict:
    return {
        "product_id": product_id,
        "product_name": f" Plan {product_id}" if product_id % 4 else None,
        "income": income,
        "accumulation": accumulation,
        "risk": risk,
    }


PRODUCTS = [
    make_product(1, 1, 0, 0.25),
    make_product(2, 0, 1, 0.342),
    make_product(3, 0, 1, 0.342),
    make_product(4, 1, 1, 0.5),
    make_product(5, 0, 0, 0.4),
    make_product(6, None, 1, 0.3),
    make_product(7, 1, None, 0.6),
    make_product(8, None, None, 0.0),
    make_product(9, 1, 0, None),
    make_product(10, 1, 0, nan),
    make_product(11, 1, 0, inf),
    make_product(12, 2, -1, -inf),
    make_product(13, 1, 1, 0.25),
    make_product(14, 1, 0, 0.45),
]


def _build_model_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    architectures = {
        "live": ([9, 6, 4, 1], ["tanh", "relu", "sigmoid"]),
        "candidate": ([9, 5, 3, 3, 2], ["relu", "tanh", "linear", "sigmoid"]),
        "unbounded": ([9, 3, 1], ["tanh", "linear"]),
    }
    scalers = [
        {
            "model": name,
            "mean": [50.0, 0.5, 2.5, 0.4, 7.0, 5.5, 0.4, 0.5, 1.9],
            "scale": [
                13.0,
                0.0 if name == "candidate" else 0.5,
                1.0,
                0.2,
                2.4,
                1.6,
                0.5,
                0.5,
                0.9,
            ],
        }
        for name in architectures
    ]
    layers = [
        {
            "model": name,
            "layer": 10 * index - 10,
            "weights": [
                [rng.gauss(0, 0.7) for _ in range(out_dim)] for _ in range(in_dim)
            ],
            "bias": [rng.gauss(0, 0.2) for _ in range(out_dim)],
            "activation": activations[index],
        }
        for name, (widths, activations) in architectures.items()
        for index, (in_dim, out_dim) in enumerate(pairwise(widths))
    ]
    return {"scaler_params": scalers, "model_layers": layers[::-1]}


MODEL_TABLES = _build_model_tables()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def append_file(data_dir, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables. All but the model and product tables default to empty."""
    tables = {"products": PRODUCTS, **MODEL_TABLES, **tables}
    for name in schemas.TABLES:
        for file_index in range(files):
            append_file(data_dir, name, tables.get(name, [])[file_index::files])
    return str(data_dir)


class _RandomValueGenerator(random.Random):
    def mostly(self, default, edge_cases: list, probability: float = 0.04):
        return self.choice(edge_cases) if self.random() < probability else default

    def instant(self) -> datetime:
        """Return a random timestamp. About a third are identical, and a few predate 1970."""
        timestamp = self.mostly(
            make_timestamp(seconds=self.randrange(12 * 86400)),
            [make_timestamp(hours=30)],
            0.33,
        )
        return self.mostly(
            timestamp,
            [make_timestamp(days=-25000), make_timestamp(days=-25000, microseconds=1)],
            0.002,
        )

    def amount(self, default: float):
        return self.mostly(
            default, [None, None, 0.0, -0.0, -3.5, nan, inf, -inf, 1e-40, 4e6]
        )

    def code(self):
        return self.mostly(self.randrange(2), [None, 2, -1, 9])


def _generate_edge_case_needs(rng: _RandomValueGenerator) -> list[dict]:
    ids = [LONG_MIN, LONG_MAX, 0, -5, -7, *range(2**32, 2**32 + 54_000, 3)]
    return [
        (
            make_record(
                record_id,
                rng.choice(
                    [7, None, rng.mostly(rng.randrange(300), [LONG_MIN, LONG_MAX])]
                ),
                age=rng.mostly(rng.randrange(18, 90), [None, -1, 0, 150]),
                gender=rng.code(),
                family_members=rng.mostly(rng.randrange(1, 6), [None, 0, 40]),
                financial_education=rng.mostly(
                    rng.random(), [None, 0.0, nan, inf, -1.0, 3e38]
                ),
                risk_propensity=rng.mostly(None, [rng.amount(rng.random()), 1.0], 0.3),
                income=rng.amount(rng.randrange(1, 900) / 4),
                wealth=rng.amount(4 + rng.lognormvariate(4, 1)),
                income_investment=rng.code(),
                accumulation_investment=rng.code(),
                financial_status=rng.mostly(None, [1.0, nan, inf]),
                inserted_at=rng.instant(),
            )
            # About 20% of the records have identical features, to produce tied predictions.
            if rng.random() < 0.8
            else make_record(
                record_id, rng.choice([7, None]), age=44, gender=1, risk_propensity=0.5
            )
        )
        for record_id in ids
    ]


def _generate_edge_case_payload(
    rng: _RandomValueGenerator, record_id: int, client_id
) -> bytes | None:
    client = json.dumps(client_id)
    text = rng.mostly(
        f'{{"id" : {record_id}, "client_id" : {client}}}',
        [
            f' {{\n"client_id":{client},\t"id":{record_id} }}\r\n',
            f'{{"trace": {{"id": 1}}, "id": {record_id}, "client_id": {client}, "é": [1, {{}}]}}',
            f'{{"id": {record_id}, "client_id": "{client}"}}',
            f'{{"id": {record_id}, "client_id": 1.5}}',
            f'{{"id": {record_id}}}',
            f'{{"id": "{record_id}", "client_id": {client}}}',
            f'{{"id": {record_id}.0, "client_id": {client}}}',
            f'{{"id": {LONG_MAX + 1}, "client_id": {client}}}',
            f'{{"ID": {record_id}, "row_id": {record_id}}}',
            f'{{"id": {record_id}, "client_id": {client}',
            f'[{{"id": {record_id}}}]',
            str(record_id),
            "null",
            "{}",
            " ",
            "",
        ],
        0.06,
    )
    return rng.mostly(text.encode(), [None, b"\xc3\x28\xff"], 0.004)


def _generate_edge_case_notifications(
    rng: _RandomValueGenerator, needs: list[dict]
) -> list[dict]:
    eligible_records = [
        row
        for row in needs
        if not make_timestamp(days=5) <= row["inserted_at"] < make_timestamp(days=6)
    ]
    offsets = [LONG_MIN, LONG_MAX, *range(-9_000, 30_000, 2)]
    boundary_delays = [-60.000001, -60, 0, 600, 600.000001, 86400, 86400.000001]
    rows = []
    for offset in offsets:
        record = rng.choice(eligible_records)
        record_id = rng.mostly(
            rng.mostly(record["id"], [12, 13], 0.01), [2**32 + 3], 0.3
        )
        client_id = rng.mostly(record["client_id"], [0, 301, None])
        delay = timedelta(
            seconds=rng.mostly(rng.randrange(5000) / 1000, boundary_delays, 0.2)
        )
        payload = _generate_edge_case_payload(rng, record_id, client_id)
        sent_at = record["inserted_at"] + delay
        rows.append({"msg_offset": offset, "payload": payload, "sent_at": sent_at})
    return rows


def _generate_edge_case_updates(
    rng: _RandomValueGenerator, needs: list[dict]
) -> list[dict]:
    rows = [
        update(
            update_id,
            rng.mostly(
                rng.mostly(rng.choice(needs[:900])["id"], [12, 14]), [2**32 + 3], 0.33
            ),
            rng.amount(rng.choice([0.25, 0.342, rng.random()])),
            rng.instant(),
        )
        | {"income_investment": rng.code(), "accumulation_investment": rng.code()}
        for update_id in range(-100, 2000)
    ]
    return rows + rng.choices(rows, k=200)


def _generate_edge_case_batch_log(rng: _RandomValueGenerator) -> list[dict]:
    rows = [{"run_id": -1, "batch_id": 0, "started_at": START_TIME}]
    for i in range(1500):
        started_at = make_timestamp(milliseconds=i * 7919 % 1500 * 1000 + 1)
        duration = timedelta(
            milliseconds=rng.mostly(rng.randrange(40) * 50, [-700, 0, -90_000])
        )
        run_id = rng.mostly(rng.randrange(60), [1000], 0.4)
        rows.append(
            {
                "run_id": run_id,
                "batch_id": rng.randrange(500 if run_id == 1000 else 12),
                "started_at": started_at,
                "finished_at": rng.mostly(started_at + duration, [None]),
                "row_count": rng.mostly(rng.randrange(3000), [None, 0, 0, -400], 0.2),
            }
        )
    return rows + rng.choices(rows, k=100)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables of edge-case values, skewed towards one client, id, timestamp and run.

    Both client 7 and the requests with a null client_id exceed the default quota.
    """
    rng = _RandomValueGenerator(seed)
    needs = _generate_edge_case_needs(rng)
    needs[6] = make_record(2**32 + 3, 7)
    quota_counts = {
        7: 1200,
        0: 4999,
        1: 5000,
        2: 6000,
        3: -20,
        4: 0,
        999: 17,
        LONG_MAX: 4990,
    }
    tables = {
        "needs": needs,
        "notifications": _generate_edge_case_notifications(rng, needs),
        "risk_updates": _generate_edge_case_updates(rng, needs),
        "quota_state": [
            {"client_id": client, "cnt": count}
            for client, count in quota_counts.items()
        ],
        "batch_log": _generate_edge_case_batch_log(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
