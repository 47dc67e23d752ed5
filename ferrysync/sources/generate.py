"""Synthetic users for load tests, generated in parallel by Spark.

``generate_users(spark, n)`` builds ``n`` users with ids 1..n in the shape
of the bulk test table that throughput figures for user copies are quoted
on. Every value is a pure function of the id and a seed (``xxhash64``), so
the rows do not depend on how Spark splits the range, and a retried task
produces the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import USERS_SCHEMA

# Characters of a generated password: ASCII letters, then digits.
PASSWORD_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
PASSWORD_LENGTH = 12
# Generated phone numbers: this prefix and eight digits from 10000000 to 99999999.
PHONE_PREFIX = "138"
PHONE_LOW, PHONE_HIGH = 10_000_000, 99_999_999
# Share of generated users that are disabled (status 0); the rest are active.
DISABLED_SHARE = 0.1
# Width of the zero-padded id in names and addresses, and the address domain.
ID_WIDTH = 10
EMAIL_DOMAIN = "example.com"


def _draw(seed: int, salt: str, modulus: int) -> Column:
    """A value in [0, modulus) determined by the id, the seed and a salt."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), F.lit(modulus))


def generate_users(spark: SparkSession, n: int, seed: int = 0, now: dt.datetime | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """``n`` users with ids 1..n, in the users table's nine columns.

    username ``user_<id:010d>``, email ``user_<id:010d>@example.com``, full
    name ``User <id:010d>``, a 12-character alphanumeric password, a phone
    ``138`` plus eight digits, status 1 for about 90% of rows and 0 for the
    rest; created_at and updated_at are ``now`` (the time of the call unless
    given), as a table's current-time defaults would set them.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    stamp = (now or dt.datetime.now()).replace(microsecond=0)
    ids = spark.range(1, n + 1, numPartitions=num_partitions)
    padded = F.lpad(F.col("id").cast("string"), ID_WIDTH, "0")
    alphabet = F.lit(PASSWORD_ALPHABET)
    password = F.concat(*[
        F.substr(alphabet, _draw(seed, f"password{i}", len(PASSWORD_ALPHABET)).cast("int") + 1, F.lit(1))
        for i in range(PASSWORD_LENGTH)])
    phone = F.concat(F.lit(PHONE_PREFIX),
                     (F.lit(PHONE_LOW) + _draw(seed, "phone", PHONE_HIGH - PHONE_LOW + 1)).cast("string"))
    disabled = _draw(seed, "status", 1_000_000) < F.lit(int(DISABLED_SHARE * 1_000_000))
    columns = {
        "id": F.col("id"),
        "username": F.concat(F.lit("user_"), padded),
        "email": F.concat(F.lit("user_"), padded, F.lit(f"@{EMAIL_DOMAIN}")),
        "password": password,
        "full_name": F.concat(F.lit("User "), padded),
        "phone": phone,
        "status": F.when(disabled, F.lit(0)).otherwise(F.lit(1)),
        "created_at": F.lit(stamp).cast("timestamp_ntz"),
        "updated_at": F.lit(stamp).cast("timestamp_ntz"),
    }
    return ids.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in USERS_SCHEMA.fields])
