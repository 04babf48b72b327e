"""SQL fragments shared by the reference queries that test the jobs.

Each job module keeps the SQL that states what its job returns beside the
job; tests run that SQL in DuckDB over the same Parquet tables (registered as
views under their table names) and compare the rows.
"""

KEYS = "run_id, model, split"

# Current prediction rows with a probability (rows equal in score_id are copies).
SCORED = "sp AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE p IS NOT NULL)"

# Confusion counts per key at threshold 0.5 from a CTE named ``sp``.
COUNTS = f"""c AS (
  SELECT {KEYS}, count(*) AS n,
         count_if(label = 1 AND p >= 0.5) AS tp, count_if(label = 0 AND p >= 0.5) AS fp,
         count_if(label = 0 AND p < 0.5) AS tn, count_if(label = 1 AND p < 0.5) AS fn
  FROM sp GROUP BY {KEYS})"""


def metric_exprs(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn", prefix: str = "") -> str:
    """Select-list of the six threshold metrics from count columns."""
    def div(a: str, b: str) -> str:
        return f"CASE WHEN ({b}) > 0 THEN ({a})::DOUBLE / ({b}) ELSE 0.0 END"

    f1p = div(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")
    f1n = div(f"2 * {tn}", f"2 * {tn} + {fn} + {fp}")
    pres_p = f"({tp} + {fn} + {fp} > 0)"
    pres_n = f"({tn} + {fp} + {fn} > 0)"
    truth_p = f"({tp} + {fn} > 0)"
    truth_n = f"({tn} + {fp} > 0)"
    macro = div(
        f"(CASE WHEN {pres_p} THEN {f1p} ELSE 0.0 END) + (CASE WHEN {pres_n} THEN {f1n} ELSE 0.0 END)",
        f"{pres_p}::INT + {pres_n}::INT",
    )
    bal = div(
        f"(CASE WHEN {truth_p} THEN {div(tp, f'{tp} + {fn}')} ELSE 0.0 END)"
        f" + (CASE WHEN {truth_n} THEN {div(tn, f'{tn} + {fp}')} ELSE 0.0 END)",
        f"{truth_p}::INT + {truth_n}::INT",
    )
    return ",\n       ".join(
        [
            f"{div(f'{tp} + {tn}', f'{tp} + {fp} + {tn} + {fn}')} AS {prefix}accuracy",
            f"{div(tp, f'{tp} + {fp}')} AS {prefix}precision",
            f"{div(tp, f'{tp} + {fn}')} AS {prefix}recall",
            f"{f1p} AS {prefix}f1",
            f"{macro} AS {prefix}macro_f1",
            f"{bal} AS {prefix}balanced_accuracy",
        ]
    )


def ranked(source: str, keys: str = KEYS, name: str = "r") -> str:
    """CTE ``name`` of per-score counts with running totals in descending score order."""
    return f"""{name}_v AS (
  SELECT {keys}, p, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM {source} GROUP BY {keys}, p),
{name} AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY {keys}) AS n_pos, sum(neg) OVER (PARTITION BY {keys}) AS n_neg,
         row_number() OVER w AS idx, count(*) OVER (PARTITION BY {keys}) AS m
  FROM {name}_v WINDOW w AS (PARTITION BY {keys} ORDER BY p DESC ROWS UNBOUNDED PRECEDING))"""


def areas(source: str, keys: str = KEYS, prefix: str = "") -> str:
    """CTE ``a`` with roc_auc and pr_auc per key over ``source``."""
    return f"""{ranked(source, keys, "ra")},
a AS (
  SELECT {keys},
         CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
              THEN sum(neg * (2 * tp - pos))::DOUBLE / (2.0 * max(n_pos) * max(n_neg)) END AS {prefix}roc_auc,
         CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
              THEN sum(pos * tp::DOUBLE / (tp + fp)) / max(n_pos) END AS {prefix}pr_auc
  FROM ra GROUP BY {keys})"""
