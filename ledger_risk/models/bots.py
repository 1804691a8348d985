"""Bot detection based on wallet behaviour. The address is never used as a feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct, substring, when

from ledger_risk.ledger.lockstep import summarize_shared_slots
from ledger_risk.ledger.timing import compute_gap_statistics
from ledger_risk.models.classifier import Classifier
from ledger_risk.rules import FEATURES
from ledger_risk.scoring.features import wallet_features
from ledger_risk.sources.scratch import checkpoint

# Wallets that end in one of these characters are held out of training.
TEST_ADDRESS_SUFFIXES = ("0", "1", "2", "3")

# Bots tend to act at regular intervals, or in lockstep with their operator's other wallets.
_CLASSIFIER = Classifier(
    inputs=(
        *FEATURES,
        "median_gap",
        "usual_share - 1 / gaps",
        "ln(gaps) * (1 - variation)",
        "shared_slots",
        "shared_slots / slots",
    ),
    label="is_bot",
)


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null `is_bot` per lower-cased `address`; ties resolve to true."""
    labels_by_address = labels.filter("is_bot IS NOT NULL").groupBy(
        lower("wallet").alias("address")
    )
    return labels_by_address.agg(
        F.max(struct("labelled_at", "is_bot"))["is_bot"].alias("is_bot")
    )


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Join each wallet's features with its inter-event gap statistics and shared slot counts."""
    slot_counts = summarize_shared_slots(events).select(
        "wallet", "slots", "shared_slots"
    )
    with_gaps = wallet_features(events).join(
        compute_gap_statistics(events), "wallet", "left"
    )
    return checkpoint(with_gaps.join(slot_counts, "wallet", "left"))


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each wallet's latest label and its `split`: 'train', 'test' or 'unlabelled'."""
    split = (
        when(col("is_bot").isNull(), "unlabelled")
        .when(substring("wallet", -1, 1).isin(*TEST_ADDRESS_SUFFIXES), "test")
        .otherwise("train")
    )
    labelled = features.join(
        get_latest_labels(labels), lower("wallet") == col("address"), "left"
    )
    return labelled.withColumn("split", split).drop("address")


def train_bot_classifier(wallets: DataFrame, model_dir: str) -> None:
    """Fit the classifier on the training split of the `with_labels` output and save it."""
    _CLASSIFIER.train(wallets.filter("split = 'train'"), model_dir)


def predict_bots(features: DataFrame, model_dir: str) -> DataFrame:
    """Add each wallet's `probability` of being a bot, using the saved model."""
    return _CLASSIFIER.predict(features, model_dir)
