"""Predict each borrower's probability of liquidation in the next quarter."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledger_risk.ledger.events import action_is
from ledger_risk.models.classifier import Classifier
from ledger_risk.rules import BORROW, FEATURES, LIQUIDATION, REPAY
from ledger_risk.scoring.backtest import with_outcome
from ledger_risk.scoring.features import wallet_features

PREDICTION_HORIZON = timedelta(days=92)
RECENT_WINDOW = timedelta(days=30)

_RECENT_ACTIONS = {
    "recent_borrows": BORROW,
    "recent_repays": REPAY,
    "recent_liquidations": LIQUIDATION,
}

_CLASSIFIER = Classifier(
    inputs=(
        *FEATURES,
        *_RECENT_ACTIONS,
        "recent_events",
        "num_repays / num_borrows",
        "num_liquidations / num_borrows",
    ),
    label="liquidated_later",
)


def _borrower_features_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    is_recent = col("event_time") >= as_of - RECENT_WINDOW
    counters = {
        name: is_recent & action_is(action) for name, action in _RECENT_ACTIONS.items()
    }
    past_events = events.filter(col("event_time") < as_of)
    features = wallet_features(
        past_events, counters={**counters, "recent_events": is_recent}
    )
    return features.filter("num_borrows > 0")


def train_liquidation_model(
    events: DataFrame, cutoff: datetime, model_dir: str
) -> None:
    """Train on the quarter before `cutoff`: features as of its start, liquidations as labels."""
    start = cutoff - PREDICTION_HORIZON
    last_quarter = events.filter(
        (col("event_time") >= start) & (col("event_time") < cutoff)
    )
    _CLASSIFIER.train(
        with_outcome(_borrower_features_as_of(events, start), last_quarter), model_dir
    )


def predict_liquidations(
    events: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Predict each borrower's `probability` for the quarter from `cutoff`, using prior events."""
    predictions = _CLASSIFIER.predict(
        _borrower_features_as_of(events, cutoff), model_dir
    )
    return predictions.select("wallet", "probability")
