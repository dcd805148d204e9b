"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Z95 = 1.96


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_uniform(salt: Column | str, key: Column | str) -> Column:
    """A uniform number in (0, 1) that depends only on `salt` (a text or a column) and the key.

    The first eight hex digits of md5('<salt>:<key in decimal>') read as an
    unsigned 32-bit integer, plus one half, over 2^32. The draw of a row never
    depends on partitioning or row order, so sampling and fold assignment are
    repeatable on any cluster.
    """
    salt = F.lit(salt) if isinstance(salt, str) else salt
    digest = F.md5(F.concat(salt, F.lit(":"), col_or_name(key).cast("string")))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (word + F.lit(0.5)) / F.lit(4294967296.0)


def clean_label(c: Column | str, labels: Sequence[str], dash_fix: bool = False) -> Column:
    """Map a raw label onto its codebook spelling, or NULL when it matches none.

    Trims, collapses inner white-space runs to one space, optionally reads an
    ASCII hyphen as an en dash, and compares ignoring case.
    """
    x = F.regexp_replace(F.regexp_replace(col_or_name(c), r"^\s+|\s+$", ""), r"\s+", " ")
    if dash_fix:
        x = F.regexp_replace(x, "-", "–")
    lookup = F.create_map(*[F.lit(v) for label in labels for v in (label.lower(), label)])
    return F.try_element_at(lookup, F.lower(x))


def nan_to_null(c: Column | str) -> Column:
    x = col_or_name(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def in_range(c: Column | str, lo: int, hi: int) -> Column:
    """True when the value lies in [lo, hi]; NULL stays NULL."""
    x = col_or_name(c)
    return (x >= lo) & (x <= hi)


def valid_or_null(c: Column | str, lo: int, hi: int) -> Column:
    x = col_or_name(c)
    return F.when(in_range(x, lo, hi), x)


def wald_moe(p: Column, eff_n: Column, z: float = Z95) -> Column:
    """z * sqrt(p(1-p)/eff_n), NULL when p or eff_n is NULL or eff_n is 0."""
    return F.lit(z) * F.sqrt(F.try_divide(p * (F.lit(1.0) - p), eff_n))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r on n pairs (t test on n-2 df).

    p = I(1 - r^2; (n-2)/2, 1/2), the regularised incomplete beta function from
    the Commons Math library bundled with Spark. NULL when r is NULL or n < 3;
    0 when |r| = 1.
    """
    x = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        (n.cast("double") - F.lit(2.0)) / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).when(
        F.abs(r) >= 1.0, F.lit(0.0)
    ).otherwise(beta)


def to_scale(c: Column | str, lo: int = 1, hi: int = 5) -> Column:
    """Clamp to [lo, hi], then round half to even onto the integer scale."""
    x = col_or_name(c)
    return F.when(x.isNotNull(), F.rint(F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))).cast("int")


def bin_ordinal(c: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Map a score to ordered labels; a value equal to a cut takes the lower label."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    x = col_or_name(c)
    out = F.when(x.isNotNull(), F.lit(labels[-1]))
    for cut, label in reversed(list(zip(cuts, labels[:-1]))):
        out = F.when(x <= F.lit(cut), F.lit(label)).otherwise(out)
    return out


def padded_code(n: Column | str, prefix: str = "R", width: int = 4) -> Column:
    """'R' + n zero-padded to at least `width` digits; longer numbers widen."""
    return F.format_string(f"{prefix}%0{width}d", col_or_name(n).cast("long"))


def poisson_count(u: Column) -> Column:
    """How often a row counts in a bootstrap replicate: the Poisson(1) quantile of a uniform draw in (0, 1)."""
    terms = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(15)]
    count = F.lit(len(terms))
    for k in reversed(range(len(terms))):
        count = F.when(u < terms[k], F.lit(k)).otherwise(count)
    return count
