"""Tests for column functions on selected inputs. All names and tax IDs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from cartorio.functions import documents, numbers, text
from cartorio.sources.tables import literal_table


def evaluate(spark, column_fn, values):
    df = literal_table(
        spark, [(value,) for value in values], "value string"
    ).repartition(1)
    return dict(df.select("value", column_fn(col("value"))).collect())


def _with_check_digits(base: str, weight_cycle: int) -> str:
    for _ in range(2):
        remainder = (
            sum(
                int(digit) * (2 + index % weight_cycle)
                for index, digit in enumerate(reversed(base))
            )
            % 11
        )
        base += str(0 if remainder < 2 else 11 - remainder)
    return base


@pytest.mark.parametrize(
    "is_valid, length, cycle",
    [(documents.is_valid_cpf, 9, 99), (documents.is_valid_cnpj, 12, 8)],
)
def test_accepts_exactly_one_check_digit_pair(spark, is_valid, length, cycle):
    rng = random.Random(1)
    bases = [f"{rng.randrange(10**length):0{length}d}" for _ in range(60)]
    results = evaluate(
        spark,
        is_valid,
        [f"{base}{suffix:02d}" for base in bases for suffix in range(100)],
    )
    accepted = {tax_id for tax_id, valid in results.items() if valid}
    assert accepted == {_with_check_digits(base, cycle) for base in bases}
