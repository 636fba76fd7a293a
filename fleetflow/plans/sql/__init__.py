"""Reference SQL (DuckDB dialect) stating what some queries return, one file per
query, named after it. Tests run each over the same tables and compare.

A file may use another query's result as a subquery by writing its name in
braces, for example ``WITH readings AS ({default_on_error})``; the named file's
text is put in its place.
"""

import os
import re

HERE = os.path.dirname(__file__)
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _raw() -> dict:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out


def _expand(text: str, raw: dict, seen: tuple = ()) -> str:
    def sub(match):
        name = match.group(1)
        if name not in raw or name in seen:
            raise ValueError(f"unknown or circular include {{{name}}}")
        return "\n" + _expand(raw[name], raw, seen + (name,)) + "\n"
    return _INCLUDE.sub(sub, text)


def reference_queries() -> dict:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    raw = _raw()
    return {name: _expand(text, raw, (name,)) for name, text in raw.items()}
