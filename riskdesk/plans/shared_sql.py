"""Shared SQL fragments and CTEs for the jobs' reference queries.

Each ``*_sql`` module defines the expected output of the corresponding job module in DuckDB SQL,
over views named after the input tables. The queries are deliberately unoptimised, with windows
over entire groups and OR joins on the flags. The tests compare the Spark jobs against them.
"""

import re

from riskdesk.functions.features import BOXCOX_EXPONENTS, FEATURES, INPUT_COLUMNS
from riskdesk.operators.quota import DEFAULT_QUOTA


def _json_integer_sql(name: str) -> str:
    return f"""CASE WHEN json_type(object, '$.{name}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(object ->> '$.{name}' AS BIGINT) END AS {name}"""


def _boxcox_sql(name: str) -> str:
    exponent = f"'{BOXCOX_EXPONENTS[name]}'::DOUBLE"
    return f"((pow({name}::DOUBLE, {exponent}) - 1) / {exponent})::FLOAT AS {name}"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def floor_timestamp_sql(timestamp: str, step_seconds: int) -> str:
    step_micros = step_seconds * 1_000_000
    micros = f"epoch_us({timestamp})"
    return f"make_timestamp({micros} - ({micros} % {step_micros} + {step_micros}) % {step_micros})"


def day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def suitability_sql(
    product_alias: str, record_alias: str, risk_column: str = "risk_propensity"
) -> str:
    return f"""({product_alias}.income = {record_alias}.income_investment
                OR {product_alias}.accumulation = {record_alias}.accumulation_investment)
        AND {product_alias}.risk <= {record_alias}.{risk_column} AND NOT isnan({record_alias}.{risk_column})"""


def product_count(record_alias: str, risk_column: str = "risk_propensity") -> str:
    return f"(SELECT count(*) FROM products p WHERE {suitability_sql('p', record_alias, risk_column)})"


def features_sql(relation: str) -> str:
    """Build a query for the features and ``scorable`` flag of a relation of raw records."""
    zero_filled_columns = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in INPUT_COLUMNS
    )
    all_finite = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
    return f"""
    SELECT *, coalesce({all_finite}, false) AS scorable FROM (
        SELECT id, age, gender, family_members, financial_education,
               {_boxcox_sql("income")}, {_boxcox_sql("wealth")},
               income_investment, accumulation_investment,
               coalesce(try_cast(status AS FLOAT), (status * 'inf'::DOUBLE)::FLOAT)
                   AS financial_status
        FROM (SELECT *, CASE WHEN wealth > 0 THEN financial_education * ln(wealth::DOUBLE) END
                            AS status
              FROM (SELECT id, {zero_filled_columns} FROM {relation})))"""


def scaled_vectors_sql(relation: str, model_filter: str = "true") -> str:
    """Build a query for the ``scaled`` vector of each scorable feature row, per matching model."""
    scaled_values = ", ".join(
        f"({name}::FLOAT - mean[{index}]) / if(scale[{index}] = 0, 1, scale[{index}])"
        for index, name in enumerate(FEATURES, start=1)
    )
    return f"""
    SELECT id, model, [{scaled_values}] AS scaled
    FROM {relation} JOIN scaler_params ON scorable AND {model_filter}"""


def model_outputs_sql(relation: str) -> str:
    """Build a query for the network's double-precision ``output`` per (id, model, scaled) row."""
    return f"""
    WITH RECURSIVE layers AS (
        SELECT model, bias, activation,
               row_number() OVER (PARTITION BY model ORDER BY layer) AS depth,
               count(*) OVER (PARTITION BY model) AS depths,
               list_transform(bias, lambda b, j: list_transform(weights, lambda w: w[j])) AS units
        FROM model_layers
    ), signal AS (
        SELECT id, model, 0::BIGINT AS depth, false AS done, scaled AS x FROM {relation}
        UNION ALL
        SELECT id, s.model, l.depth, l.depth = depths,
               list_transform(
                   list_transform(units, lambda w, j: bias[j] + list_dot_product(x, w)),
                   lambda z: CASE activation WHEN 'relu' THEN greatest(z, 0)
                                             WHEN 'tanh' THEN tanh(z)
                                             WHEN 'sigmoid' THEN 1 / (1 + exp(-z)) ELSE z END)
        FROM signal s JOIN layers l ON l.model = s.model AND l.depth = s.depth + 1
    )
    SELECT id, model, x[1] AS output FROM signal WHERE done"""


def live_risk_sql(relation: str) -> str:
    """Build a query for the live model's ``risk`` per scorable id in a relation of raw records."""
    vectors_sql = scaled_vectors_sql(f"({features_sql(relation)})", "model = 'live'")
    return f"SELECT id, output::FLOAT AS risk FROM ({model_outputs_sql(f'({vectors_sql})')})"


# Listed in dependency order: each CTE may reference earlier ones.
_SHARED_CTES = {
    "parsed": f"""
        SELECT msg_offset, sent_at, payload, id, client_id,
               CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                    WHEN object IS NULL THEN 'malformed'
                    WHEN id IS NULL THEN 'no_id' END AS problem
        FROM (SELECT *, {_json_integer_sql("id")}, {_json_integer_sql("client_id")}
              FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
                    FROM (SELECT *, try(decode(payload)) AS text FROM notifications)))""",
    "decided": f"""
        SELECT msg_offset, id, client_id, sent_at,
               row_number() OVER (PARTITION BY client_id ORDER BY msg_offset) AS request_no,
               request_no <= {DEFAULT_QUOTA} AS admitted
        FROM parsed WHERE id IS NOT NULL""",
    "prepared": features_sql("needs"),
    "model_outputs": model_outputs_sql(f"({scaled_vectors_sql('prepared')})"),
    "predicted": f"""
        SELECT id, risk AS risk_propensity, f.income_investment, f.accumulation_investment,
               f.financial_status, client_id, inserted_at
        FROM ({live_risk_sql("needs")}) JOIN prepared f USING (id) JOIN needs USING (id)""",
    "counted": f"SELECT *, {product_count('s')} AS product_count FROM predicted s",
    "pairs": f"SELECT s.*, p.* FROM predicted s JOIN products p ON {suitability_sql('p', 's')}",
    "winners": """
        SELECT * FROM risk_updates
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY issued_at DESC, update_id DESC) = 1""",
}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query references, directly or transitively."""
    definitions, combined_sql = [], query
    for name, definition in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", combined_sql):
            definitions.insert(0, f"{name} AS MATERIALIZED ({definition})")
            combined_sql += definition
    return (
        f"WITH {', '.join(definitions)} SELECT * FROM ({query})"
        if definitions
        else query
    )
