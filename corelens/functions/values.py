"""Column expressions for sample values, entities and components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Components of a mobile-core deployment, in the order feature columns use.
COMPONENTS = ["amf", "ausf", "bsf", "gnb", "mongodb", "nrf", "nssf", "pcf", "scp",
              "smf", "udm", "udr", "ue", "upf"]

# Metric names of the scraped telemetry.
CPU_SECONDS = "container_cpu_usage_seconds_total"
MEMORY_BYTES = "container_memory_working_set_bytes"
RESTARTS = "kube_pod_container_status_restarts_total"
GTP_IN = "fivegs_ep_n3_gtp_indatapktn3upf"
GTP_OUT = "fivegs_ep_n3_gtp_outdatapktn3upf"
AMF_SESSIONS = "amf_session"
REG_REQUESTS = "fivegs_amffunction_rm_reginitreq"
REG_FAILURES = "fivegs_amffunction_rm_reginitfail"
HPA_CURRENT = "kube_horizontalpodautoscaler_status_current_replicas"
HPA_MAX = "kube_horizontalpodautoscaler_spec_max_replicas"

MICROS = 1_000_000


# White space stripped from text ends: blank, tab, line feed, carriage return, form feed,
# vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_ws(text: Column | str) -> Column:
    """Text without leading and trailing white space (blanks, tabs, line breaks).

    ``trim`` removes blanks only; logs written by shell tools also carry tabs.
    ``btrim`` with an explicit set is a plain scan, far cheaper than a regex.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_value(text: Column | str) -> Column:
    """Sample text to a double: text stripped of white space, infinities kept.

    NULL, empty, any-case ``nan`` and unparseable text become NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    # Stripping costs more than the cast, and hardly any value needs it.
    parsed = F.coalesce(col.try_cast("double"), strip_ws(col).try_cast("double"))
    return F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed)


def is_finite(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.isNotNull() & (F.abs(col) < F.lit(INF))


def entity_of(pod: str = "pod", exported_pod: str = "exported_pod",
              instance: str = "instance") -> Column:
    """First identity label present, else ``unknown``."""
    return F.coalesce(F.col(pod), F.col(exported_pod), F.col(instance), F.lit("unknown"))


def component_of(entity: Column | str) -> Column:
    """Text before the first ``-``; host:port entities stay whole."""
    col = F.col(entity) if isinstance(entity, str) else entity
    return F.substring_index(col, "-", 1)


def micros(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col)


def from_micros(us: Column | str) -> Column:
    col = F.col(us) if isinstance(us, str) else us
    return F.timestamp_micros(col)


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of the step at or before ``us`` (epoch aligned)."""
    return F.floor(us / F.lit(step_us)).cast("long") * F.lit(step_us)


def ceil_to(us: Column, step_us: int) -> Column:
    return F.ceil(us / F.lit(step_us)).cast("long") * F.lit(step_us)


def bucket_of(ts: Column | str, step_s: float) -> Column:
    """Left-closed, left-labelled UTC bucket start of a timestamp."""
    step_us = int(round(step_s * MICROS))
    return from_micros(floor_to(micros(ts), step_us))


def safe_div(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """Division that yields ``default`` (NULL if not given) on a zero denominator."""
    out = F.try_divide(num, den)
    if default is None:
        return out
    return F.coalesce(out, F.lit(default) if not isinstance(default, Column) else default)
