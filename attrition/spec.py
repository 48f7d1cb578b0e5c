"""The feature layout shared by batch jobs, training and the request stream.

Serving is positional, so the order of ``feature_columns`` is part of the
model's interface: 12 numeric inputs, then one indicator per listed area code,
then one indicator per listed state code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Area codes that get their own indicator column, in model order.
AREA_CODES = (408, 415, 510)

# The 50 US states and DC, alphabetically by code: one indicator each, in model order.
STATES = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DC", "DE", "FL", "GA", "HI", "IA",
    "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO", "MS",
    "MT", "NC", "ND", "NE", "NH", "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA",
    "RI", "SC", "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
)

# Call types that become usage columns, in model order.
CALL_TYPES = ("Day", "Eve", "Night", "Intl")

# The default frozen churn model of the tree-node table.
DEFAULT_MODEL_ID = 8000000000003

# Release gate: recall, accuracy and precision must all exceed these.
GATE_RECALL = 0.7
GATE_ACCURACY = 0.9
GATE_PRECISION = 0.9

# Default training settings: learning rate, trees, leaves per tree.
LEARNING_RATE = 0.05
N_TREES = 100
NUM_LEAVES = 10


@dataclass(frozen=True)
class FeatureSpec:
    """Names and vocabularies of one subscriber schema.

    ``flags`` hold yes/no text that becomes 1/0; ``counts`` are numeric
    profile columns; usage columns come from the call table, one minutes and
    one calls column per listed call type.
    """

    key: str = "User_id"
    label: str = "Churn"
    flags: tuple[str, ...] = ("Intl_Plan", "VMail_Plan")
    counts: tuple[str, ...] = ("VMail_Message", "CustServ_Calls")
    area_column: str = "Area_Code"
    state_column: str = "State"
    area_codes: tuple[int, ...] = AREA_CODES
    states: tuple[str, ...] = STATES
    call_type_column: str = "Call_type"
    duration_column: str = "Duration"
    call_types: tuple[str, ...] = CALL_TYPES
    yes_value: str = "yes"
    indicator_separator: str = "="

    @property
    def usage_columns(self) -> tuple[str, ...]:
        cols: list[str] = []
        for t in self.call_types:
            cols += [f"{t}_Mins", f"{t}_Calls"]
        return tuple(cols)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        return self.flags + self.counts + self.usage_columns

    @property
    def ranged_features(self) -> tuple[str, ...]:
        """Inputs on a continuous scale; the others are flags, counts and indicators."""
        return tuple(f"{t}_Mins" for t in self.call_types)

    @property
    def area_indicators(self) -> tuple[str, ...]:
        sep = self.indicator_separator
        return tuple(f"{self.area_column}{sep}{a}" for a in self.area_codes)

    @property
    def state_indicators(self) -> tuple[str, ...]:
        sep = self.indicator_separator
        return tuple(f"{self.state_column}{sep}{s}" for s in self.states)

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return self.numeric_features + self.area_indicators + self.state_indicators

    @property
    def yes_no_columns(self) -> tuple[str, ...]:
        return self.flags + (self.label,)


SUBSCRIBER_SPEC = FeatureSpec()
