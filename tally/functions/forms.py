"""Search-form request bodies of the station portal.

A request is the URL-encoded form of nine fields in a fixed order. Unset
filters keep their defaults (``0`` for the selects), so a state search sets
``sEstado``, a city search ``sEstado`` and ``sMunicipio``, and a brand search
``sBandeira``. The body doubles as the key that pairs a request with its
stored page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Form fields in the order the portal receives them, with their default values.
FORM_DEFAULTS = (
    ("sCnpj", ""),
    ("sRazaoSocial", ""),
    ("sEstado", "0"),
    ("sMunicipio", "0"),
    ("sBandeira", "0"),
    ("sProduto", "0"),
    ("sTipodePosto", "0"),
    ("p", "1"),
    ("hPesquisar", "PESQUISAR"),
)


def form_encode(value: Column) -> Column:
    """application/x-www-form-urlencoded text: space as ``+``, ``*`` escaped, ``~`` kept."""
    enc = F.url_encode(value)
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def form_body(**overrides: Column | str) -> Column:
    """Request body with the given fields set and every other field at its default."""
    known = {k for k, _ in FORM_DEFAULTS}
    unknown = set(overrides) - known
    if unknown:
        raise ValueError(f"unknown form fields: {sorted(unknown)}")
    parts = []
    for key, default in FORM_DEFAULTS:
        v = overrides.get(key)
        if v is None:
            parts.append(F.lit(f"{key}={default}"))
        else:
            v = F.col(v) if isinstance(v, str) else v
            parts.append(F.concat(F.lit(f"{key}="), form_encode(v.cast("string"))))
    return F.concat_ws("&", *parts)


def landing_body() -> Column:
    """The landing page is fetched without a body."""
    return F.lit("")
