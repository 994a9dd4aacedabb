"""DuckDB statements that state what some queries return, for checking them.

Each statement is a ``.sql`` file beside the code of the query it describes,
named for what it computes. A file may name run parameters (``$as_of``) and
other statements (``$current_order_headers``) with ``$`` placeholders;
rendering fills parameters with SQL literals and nests other statements as
sub-queries. A parameter may also stand for a statement, so that one rule
set can be applied to different inputs. The statements read the source tables under their own names.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_ROOT = Path(__file__).resolve().parent.parent
_FOLDERS = ("operators", "sources", "plans", "streaming")


def sql_file(name: str) -> str:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no statement named {name}")


def render(name: str, params: dict[str, str]) -> str:
    """The statement ``name`` with parameters filled and nested statements inlined."""
    text = Template(sql_file(name))
    names = {m.group("named") or m.group("braced") for m in text.pattern.finditer(text.template)} - {None}
    filled = {n: _fill(n, params) for n in names}
    return text.substitute(filled)


def _fill(name: str, params: dict[str, str]) -> str:
    value = params.get(name)
    if value is None:
        return f"(\n{render(name, params)}\n)"
    if value.startswith("@"):
        return f"(\n{render(value[1:], params)}\n)"
    return value


def statement(name: str) -> str:
    """A parameter value that stands for the statement ``name``."""
    return f"@{name}"


def ts(value: str) -> str:
    return f"TIMESTAMP '{value}'"


def date(value: str) -> str:
    return f"DATE '{value}'"


def text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("'", "''") + "'"
