"""Scoring and persistence for a trained model, which consists of an encoder and its learners."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from aerolag.errors import InputError
from aerolag.functions.sql_text import quoted
from aerolag.models.encoding import EFFECTS_SCHEMA, Encoder
from aerolag.models.learners import Learner, load_learner
from aerolag.operators.metrics import PREDICTION
from aerolag.runtime import run_concurrently, map_concurrently
from aerolag.sources import filesystem
from aerolag.sources.output import claim_output_path, store, write_text_file

log = logging.getLogger(__name__)


def base_prediction_columns(n_bases: int) -> list[str]:
    """Return the names of the base learners' prediction columns, which the final learner reads."""
    return [f"_base_{index}" for index in range(n_bases)]


def save_encoder(encoder: Encoder, path: str) -> None:
    store(encoder.effects, f"{path}/effects")
    write_text_file(
        encoder.effects.sparkSession,
        f"{path}/encoder.json",
        json.dumps(encoder.settings()),
    )


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    settings = json.loads(filesystem.read_text(spark, f"{path}/encoder.json"))
    return Encoder.from_settings(
        settings, spark.read.schema(EFFECTS_SCHEMA).parquet(f"{path}/effects")
    )


@dataclass(frozen=True)
class Model:
    """A trained model. ``final`` reads the encoded features or, when blending or stacking, the ``bases`` predictions."""

    encoder: Encoder
    final: Learner
    bases: Sequence[Learner] = ()

    def predict(
        self, df: DataFrame, base_predictions_col: str | None = None
    ) -> DataFrame:
        """Append ``prediction`` and, if ``base_predictions_col`` is set, an array of the base predictions."""
        return self.predict_encoded(
            self.encoder.apply(df), df.columns, base_predictions_col
        )

    def predict_encoded(
        self,
        encoded_df: DataFrame,
        keep_cols: Sequence[str],
        base_predictions_col: str | None = None,
    ) -> DataFrame:
        """Like ``predict``, but for already encoded rows. Of the input columns, only ``keep_cols`` are retained."""
        scored_df = encoded_df
        base_cols = base_prediction_columns(len(self.bases))
        for learner, column in zip(self.bases, base_cols):
            scored_df = learner.predict(scored_df, column)
        extra_cols = (
            [array(*base_cols).alias(base_predictions_col)]
            if base_predictions_col
            else []
        )
        return self.final.predict(scored_df, PREDICTION).select(
            *map(quoted, keep_cols), *extra_cols, PREDICTION
        )

    def save(self, path: str) -> None:
        """Save the model, unless it had no training rows. ``model.json`` stays empty until all other writes finish."""
        if not self.encoder.n_rows:
            log.warning(
                "There were no training rows, so no model is saved; an earlier one at %s stays",
                path,
            )
            return
        spark = self.encoder.effects.sparkSession
        learners = [self.final, *self.bases]

        def save_learner(index: int) -> dict:
            claim_output_path(spark, f"{path}/learner_{index}")
            return learners[index].save(f"{path}/learner_{index}")

        write_text_file(spark, f"{path}/model.json", "")
        settings, _ = run_concurrently(
            spark,
            lambda: map_concurrently(spark, save_learner, range(len(learners))),
            lambda: save_encoder(self.encoder, path),
        )
        write_text_file(spark, f"{path}/model.json", json.dumps(settings))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        manifest_path = f"{path}/model.json"
        return filesystem.exists(spark, manifest_path) and bool(
            filesystem.read_text(spark, manifest_path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        if not cls.is_saved(spark, path):
            raise InputError(f"There is no saved model at {path}")
        settings = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        final, *bases = (
            load_learner(entry, f"{path}/learner_{i}")
            for i, entry in enumerate(settings)
        )
        return cls(load_encoder(spark, path), final, bases)
