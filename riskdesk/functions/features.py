"""Column expressions that derive the model's nine features from a raw record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.functions.values import is_finite

# Feature order expected by the scaler and the network.
FEATURES = (
    "age",
    "gender",
    "family_members",
    "financial_education",
    "income",
    "wealth",
    "income_investment",
    "accumulation_investment",
    "financial_status",
)

# Source columns for the features; financial_status is always recomputed.
INPUT_COLUMNS = FEATURES[:-1]

# Flags for the two investment needs a record can declare.
FLAG_COLUMNS = ("income_investment", "accumulation_investment")

# Box-Cox exponents used to train the models.
BOXCOX_EXPONENTS = {"income": 0.3026418664067109, "wealth": 0.1336735055366279}


def boxcox(amount: Column, exponent: float) -> Column:
    """Apply the Box-Cox transform in double precision."""
    return F.log(amount) if exponent == 0 else (F.pow(amount, exponent) - 1) / exponent


def financial_status(education: Column, wealth: Column) -> Column:
    """Return financial education times the log of raw wealth, or null unless wealth is positive."""
    return (education * F.log(wealth)).cast("float")


def column_or_default(name: str, default: float = 0) -> Column:
    """Return a numeric column with nulls replaced by ``default``, preserving its schema type."""
    return F.coalesce(name, F.lit(default).cast(schemas.NEEDS[name].dataType))


def advice_flag_columns() -> dict[str, Column]:
    """Return the two flag columns used for advice, with nulls replaced by 0."""
    return {name: column_or_default(name) for name in FLAG_COLUMNS}


def feature_columns(**replaced: Column) -> dict[str, Column]:
    """Return the features by name. Keyword arguments override inputs for what-if scoring."""
    inputs = {
        name: replaced[name] if name in replaced else column_or_default(name)
        for name in INPUT_COLUMNS
    }
    boxcox_features = {
        name: boxcox(inputs[name], exponent).cast("float")
        for name, exponent in BOXCOX_EXPONENTS.items()
    }
    status = financial_status(inputs["financial_education"], inputs["wealth"])
    return inputs | boxcox_features | {"financial_status": status}


def is_scorable() -> Column:
    """Check whether all nine features of a raw record are finite. The result is never null.

    A Box-Cox value is finite if and only if its input is finite and non-negative, so the
    transform itself does not need to be computed.
    """
    income = column_or_default("income")
    wealth = column_or_default("wealth")
    status = financial_status(column_or_default("financial_education"), wealth)
    return (wealth > 0) & (income >= 0) & is_finite(income) & is_finite(status)


def unscorable_reason() -> Column:
    """Return the first reason a raw record cannot be scored, or null if it is scorable."""
    return (
        F.when(F.col("wealth").isNull(), "wealth_missing")
        .when(F.col("wealth") <= 0, "wealth_not_positive")
        .when(F.col("income") < 0, "income_negative")
        .when(~is_scorable(), "not_finite")
    )


def risk_label() -> Column:
    """Return the stored risk propensity if it is a valid label in [0, 1], otherwise null."""
    risk = F.col("risk_propensity")
    return F.when(risk.between(0, 1), risk)
