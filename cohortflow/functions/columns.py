"""Column expressions shared by the jobs. All of them stay JVM-side."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow import settings as S


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch(ts) -> Column:
    """Timestamp to whole epoch seconds (floored)."""
    return F.unix_seconds(col(ts))


def epoch_or_zero(ts) -> Column:
    """Epoch seconds, 0 standing for 'never happened'."""
    return F.coalesce(F.unix_seconds(col(ts)), F.lit(0).cast("long"))


def utc_date(epoch_seconds) -> Column:
    """UTC calendar date of epoch seconds (0 reads as 1970-01-01)."""
    return F.to_date(F.timestamp_seconds(col(epoch_seconds)))


def variation_at(exp_id, ids="experiment_ids", variations="experiment_variations") -> Column:
    """Variation at the first position of ``exp_id`` in the id array; null when absent."""
    pos = F.array_position(col(ids), exp_id if isinstance(exp_id, Column) else F.lit(exp_id))
    return F.when(pos > 0, F.get(col(variations), (pos - 1).cast("int")))


def rights_digit(rights, position: int) -> Column:
    """Decimal digit ``position`` (0 = units) of an entitlement mask."""
    return (F.floor(col(rights) / F.lit(10 ** position)) % 10).cast("int")


def rights_class_digits(class_name: str | None) -> str:
    """Allowed digits of a class as a string ('' = any digit); without a name, of 'all'. Raises on unknown names."""
    name = "all" if class_name is None else class_name.lower()
    if name not in S.RIGHTS_CLASSES:
        raise ValueError(f"unknown rights class: {class_name!r}")
    digits = S.RIGHTS_CLASSES[name]
    return "" if digits is None else "".join(str(d) for d in digits)


def rights_mask_ok(rights, masks: list, compat: bool = False) -> Column:
    """Rights test driven by per-row digit masks, one per product ('' accepts any digit).

    With ``compat`` the third to fifth products read the second product's digit.
    """
    cond = F.lit(True)
    for i, mask in enumerate(masks):
        digit = rights_digit(rights, 1 if compat and i >= 2 else i).cast("string")
        cond = cond & ((col(mask) == "") | (F.instr(col(mask), digit) > 0))
    return cond


def store_share(platform) -> Column:
    """Share of a price the developer keeps: 0.70 on iOS, 0.85 on Android, else all of it."""
    p = F.lower(F.coalesce(col(platform), F.lit("")))
    return (F.when(p.contains("ios"), F.lit(S.IOS_FIRST_YEAR_SHARE))
            .when(p.contains("and"), F.lit(S.STORE_SHARE))
            .otherwise(F.lit(1.0)))


def intro_adjusted(product_id, price) -> Column:
    """Price of an introductory product rescaled to its regular-price equivalent."""
    return F.when(col(product_id).isin(*S.INTRO_PRODUCTS), col(price) * F.lit(19.99) / F.lit(39.99)) \
        .otherwise(col(price))


def one_time_purchase(duration_count, service_name, trial, product_id) -> Column:
    """1 for one-time purchases, 0 for recurring plans (inputs already defaulted)."""
    pid = col(product_id)
    otp = ((col(duration_count) == 0) & (col(service_name) == "") & (col(trial) == 0)) \
        | pid.startswith("onetime") | pid.endswith("|paid_trial")
    return F.when(otp, 1).otherwise(0)


def upgrade_credit(keys="param_keys", values="param_values") -> Column:
    """Minus the 'usd_refund' parameter read as a 32-bit float; 0 when absent or not a number."""
    pos = F.array_position(col(keys), F.lit("usd_refund"))
    raw = F.when(pos > 0, F.get(col(values), (pos - 1).cast("int")))
    return -F.coalesce(raw.try_cast("float").cast("double"), F.lit(0.0))


def normal_sf_two_sided(z) -> Column:
    """2 * Phi(-|z|) for a standard normal, via the JVM's complementary error function."""
    arg = F.abs(col(z)) / F.lit(math.sqrt(2.0))
    erfc = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg)
    return F.when(arg.isNotNull(), erfc.cast("double"))


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a constant probability (computed once, on the driver)."""
    return NormalDist().inv_cdf(p)


def finite(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def null_to(df, defaults: dict):
    """Replace nulls (only nulls; NaN stays NaN) of the given columns with defaults."""
    cols = []
    for name in df.columns:
        if name in defaults:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name]).cast(dict(df.dtypes)[name])).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def join_null_safe(left, right, keys: list[str], how: str = "inner"):
    """Join on ``keys`` treating null as a value (subscription keys may be null)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
