"""The two shipped jobs as commands: feature matrices, and training or scoring with them.

    python -m carepath features train INPUT_FOLDER OUTPUT [--wide]
    python -m carepath features test INPUT_FOLDER OUTPUT [--wide]
    python -m carepath model train INPUT_FOLDER MODEL [--progress FOLDER]
    python -m carepath model test INPUT_FOLDER OUTPUT --model MODEL
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from carepath.models.boosting import BoostSettings
from carepath.operators.encoding import multi_hot_wide
from carepath.plans import features, modeling
from carepath.sources.sinks import write_matrix


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carepath", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["features", "model"], help="make a feature matrix, or train or apply the model")
    parser.add_argument("step", choices=["train", "test"], help="labelled training data, or data to score")
    parser.add_argument("input", help="folder of the clinical tables")
    parser.add_argument("output", help="matrix, model or predictions to write; an earlier one is replaced")
    parser.add_argument("--wide", action="store_true", help="write one 0/1 column per code seen instead of code lists")
    parser.add_argument("--model", help="saved model to score with")
    parser.add_argument("--progress", help="folder for finished parts of a training; started with it again, a stopped run goes on")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"carepath {given.job} {given.step}").getOrCreate()
    if given.job == "features":
        make = features.windowed_training_features if given.step == "train" else features.scoring_features
        if given.wide:
            write_matrix(multi_hot_wide(make(spark, given.input)), given.output)
        else:
            make(spark, given.input, given.output)
    elif given.step == "train":
        modeling.train_model(spark, given.input, BoostSettings(), given.output, given.progress)
    else:
        if not given.model:
            parser.error("scoring needs --model")
        modeling.score_patients(spark, given.input, given.model, given.output)


if __name__ == "__main__":
    main()
