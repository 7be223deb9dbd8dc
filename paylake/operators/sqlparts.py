"""Pieces of DuckDB SQL shared by the oracle queries that check the operators.

``round2`` rounds a double half up to cents the way Spark does (through its shortest decimal
text), which DuckDB's own ``round`` on doubles does not always do.
"""


def round2(expr: str, digits: int = 2) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 20)), {digits}) AS DOUBLE)"


VALID = "(status = 'completada' AND amount > 0)"
FEE = ("CASE WHEN txn_type = 'persona_a_comercio' THEN "
       + round2("amount * CAST(0.015 AS DOUBLE)") + " ELSE 0.0 END")
PEAK = ("coalesce((txn_time BETWEEN '12:00' AND '14:00') OR (txn_time BETWEEN '18:00' AND '22:00'), false)")
BAND = ("CASE WHEN amount IS NULL THEN NULL WHEN amount < 20 THEN 'micro' "
        "WHEN amount < 100 THEN 'medio' ELSE 'alto' END")
