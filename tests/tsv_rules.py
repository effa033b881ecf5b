"""Plain-Python statement of the title TSV parsing rules, used as a brute-force check."""

from __future__ import annotations

import re

INT_TEXT = re.compile(r"-?[0-9]+\Z")
INT_COLUMNS = (4, 5, 6, 7)


def to_int(s):
    if s is None or not INT_TEXT.match(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def split_default(line: str) -> list:
    """Fields under default quoting: a leading quote closed right before a tab or the end."""
    vals, rest = [], line
    while len(vals) < 9 and rest is not None:
        if rest.startswith('"'):
            close, pos = None, 1
            while True:
                q = rest.find('"', pos)
                if q < 0:
                    break
                if q + 1 == len(rest) or rest[q + 1] == "\t":
                    close = q
                    break
                pos = q + 1
            if close is None:
                vals.append(rest[1:])
                rest = None
            else:
                vals.append(rest[1:close])
                rest = rest[close + 2:] if close + 1 < len(rest) else None
        else:
            t = rest.find("\t")
            if t < 0:
                vals.append(rest)
                rest = None
            else:
                vals.append(rest[:t])
                rest = rest[t + 1:]
    return vals


def parse_default(line: str) -> tuple:
    vals = split_default(line)
    vals += [None] * (9 - len(vals))
    vals = [None if v == "" else v for v in vals[:9]]
    return tuple(to_int(v) if i in INT_COLUMNS else v for i, v in enumerate(vals))


def parse_clean(line: str) -> tuple:
    vals = line.split("\t")[:9]
    vals += [None] * (9 - len(vals))
    vals = [None if v in ("", "\\N") else v for v in vals]
    return tuple(to_int(v) if i in INT_COLUMNS else v for i, v in enumerate(vals))


def malformed(line: str) -> bool:
    f = line.split("\t")
    if len(f) != 9:
        return True
    return not all(f[i] == "\\N" or to_int(f[i]) is not None for i in INT_COLUMNS)


def data_lines(files: dict[str, list[str]]):
    for name, lines in files.items():
        for no, line in enumerate(lines, start=1):
            if no != 1 and line != "":
                yield name, no, line
