"""Column roles of the payments table.

These lists decide which columns a model may see. The target is
``isMoneyLaundering``; four columns leak it and two are account identifiers.
"""

from __future__ import annotations

# The seventeen payment columns a delivery is expected to carry, in file order.
EXPECTED_COLUMNS = (
    "step", "type", "amount", "category", "nameOrig", "nameDest",
    "oldbalanceOrg", "newbalanceOrig", "isFraud", "isMoneyLaundering",
    "laundering_typology", "metadata", "fraud_probability",
    "hour", "day_of_week", "day_of_month", "month",
)

ROW_ID = "row_id"
TARGET = "isMoneyLaundering"
HEAVY_TEXT = "metadata"

# Columns that reveal the target and must never reach a model.
LEAKAGE = ("isFraud", "laundering_typology", "metadata", "fraud_probability")
# Account identifiers: near-unique keys, excluded from modelling.
IDENTIFIERS = ("nameOrig", "nameDest")
# Simulator sequence index: audited, not modelled.
SIMULATION_INDEX = "step"

CATEGORICAL = ("type", "category")
NUMERIC_SAFE = (
    "amount", "oldbalanceOrg", "newbalanceOrig",
    "hour", "day_of_week", "day_of_month", "month",
)
# The nine safe features in the order the cleaned table carries them.
SAFE_FEATURES = (
    "type", "amount", "category", "oldbalanceOrg", "newbalanceOrig",
    "hour", "day_of_week", "day_of_month", "month",
)
# The eleven engineered features in their canonical order.
ENGINEERED = (
    "balance_change_orig", "balance_change_minus_amount",
    "amount_to_oldbalance_ratio", "amount_to_newbalance_ratio",
    "balance_change_to_oldbalance_ratio",
    "is_zero_oldbalanceOrg", "is_zero_newbalanceOrig",
    "log_amount", "log_oldbalanceOrg", "log_newbalanceOrig",
    "log_abs_balance_change",
)
INTEGER_ENGINEERED = ("is_zero_oldbalanceOrg", "is_zero_newbalanceOrig")
# The 18 numeric model inputs, in encoded-vector order.
NUMERIC_FEATURES = NUMERIC_SAFE + ENGINEERED
# All 20 pre-encoding model inputs.
MODEL_INPUTS = SAFE_FEATURES + ENGINEERED

PAYMENT_TYPES = {
    "row_id": "bigint", "step": "int", "type": "string", "amount": "double",
    "category": "string", "nameOrig": "string", "nameDest": "string",
    "oldbalanceOrg": "double", "newbalanceOrig": "double", "isFraud": "int",
    "isMoneyLaundering": "int", "laundering_typology": "string",
    "metadata": "string", "fraud_probability": "double", "hour": "int",
    "day_of_week": "int", "day_of_month": "int", "month": "int",
}
PAYMENT_COLUMNS = (ROW_ID,) + EXPECTED_COLUMNS


def role_of(column: str) -> str:
    if column == ROW_ID:
        return "identity"
    if column == TARGET:
        return "target"
    if column in LEAKAGE:
        return "leakage"
    if column in IDENTIFIERS:
        return "identifier"
    if column == SIMULATION_INDEX:
        return "simulation index"
    if column in SAFE_FEATURES:
        return "feature"
    return "unexpected"


def feature_group(column: str):
    if column in CATEGORICAL:
        return "categorical"
    if column in SAFE_FEATURES:
        return "numeric"
    return None
