"""Every analysis that carries a reference SQL constant (``NAME_SQL`` beside
``name``) must return the same rows as that SQL run by DuckDB on the same
tables, on the regular tables and on the odd ones (NULLs, repeats)."""

import importlib

import pytest

from tests.oracle import assert_matches_sql

MODULES = ["trends", "sales", "customers", "fulfilment", "reports", "quality", "baskets", "order_level", "places", "comments", "cube", "delivery"]


def _cases():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(f"agora.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _cases())
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, where):
    location = request.getfixturevalue(where)
    assert_matches_sql(fn(spark, location), location, sql)
