"""Job inputs: Parquet tables and the pseudonymization secret."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

SECRET_CONF_KEY = "spark.panelcast.pseudonym.secret"
_INSECURE_DEFAULT_SECRET = "for trial runs only"


class InsecureKeyWarning(UserWarning):
    """Warning raised when pseudonyms are generated with the publicly known default key."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the Spark session config.

    If it is unset, warn and fall back to a public key, which lets anyone reverse the pseudonyms.
    """
    if secret := spark.conf.get(SECRET_CONF_KEY, None):
        return secret
    message = f"{SECRET_CONF_KEY} is not set, so pseudonyms use a public key"
    warnings.warn(message, InsecureKeyWarning, stacklevel=2)
    return _INSECURE_DEFAULT_SECRET
