"""A small, safe template language for chat formats, compiled to Python closures.

    {{ value }}  {% for x in values %} {% endfor %}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}

Values are names, ``name.field``, quoted strings and whole numbers, joined by
``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and passed to given filters with
``|``.  There are no calls and no access to Python attributes, so a template can
only read what it is given.  Text under ``generation`` is what a model is
trained to produce.

``compile_template`` parses a template into a tree, folds what is constant, and
returns a function that yields ``(text, generated)`` parts one after the other;
loops read their values lazily, so a conversation may be longer than memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

Part = tuple[str, bool]
Scope = dict[str, Any]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"""
                    r"""|(?P<sign>==|!=|[.|+()]))""")


class TemplateError(ValueError):
    """The template does not follow the language."""


class _Constant:
    """A value known when the template is compiled."""

    def __init__(self, value: Any):
        self.value = value

    def __call__(self, scope: Scope) -> Any:
        return self.value


def _fold(operation: Callable, *values: Callable) -> Callable:
    if all(isinstance(v, _Constant) for v in values):
        return _Constant(operation(*(v.value for v in values)))
    if len(values) == 1:
        only = values[0]
        return lambda scope: operation(only(scope))
    left, right = values
    return lambda scope: operation(left(scope), right(scope))


def _field(value: Any, name: str) -> Any:
    if not isinstance(value, Mapping):
        raise TemplateError(f"no field {name} here")
    return value.get(name, "")


class _Values:
    """Recursive-descent parser of one value."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Callable:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def either(self) -> Callable:
        value = self.both()
        while self.take("or"):
            value = _fold(lambda a, b: a or b, value, self.both())
        return value

    def both(self) -> Callable:
        value = self.negated()
        while self.take("and"):
            value = _fold(lambda a, b: a and b, value, self.negated())
        return value

    def negated(self) -> Callable:
        if self.take("not"):
            return _fold(lambda a: not a, self.negated())
        value = self.joined()
        sign = self.take("==", "!=")
        if sign:
            same = sign == "=="
            value = _fold(lambda a, b: (a == b) is same, value, self.joined())
        return value

    def joined(self) -> Callable:
        value = self.filtered()
        while self.take("+"):
            value = _fold(lambda a, b: a + b, value, self.filtered())
        return value

    def filtered(self) -> Callable:
        value = self.single()
        while self.take("|"):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = _fold(self.filters[name], value)
        return value

    def single(self) -> Callable:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return value
        kind, token = self.tokens.pop(0) if self.tokens else ("", "")
        if kind == "text":
            return _Constant(token[1:-1])
        if kind == "number":
            return _Constant(int(token))
        if kind != "name":
            raise TemplateError(f"a value is missing before {token!r}")
        value = lambda scope: scope.get(token, "")
        while self.take("."):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            value = _reader(value, name)
        return value


def _reader(inner: Callable, name: str) -> Callable:
    return lambda scope: _field(inner(scope), name)


def _text(value: str) -> Callable[[Scope, bool], Iterator[Part]]:
    def run(scope: Scope, generated: bool) -> Iterator[Part]:
        yield value, generated
    run.constant = value
    return run


def _output(value: Callable) -> Callable[[Scope, bool], Iterator[Part]]:
    if isinstance(value, _Constant):
        return _text(str(value.value))

    def run(scope: Scope, generated: bool) -> Iterator[Part]:
        yield str(value(scope)), generated
    return run


def _sequence(steps: list[Callable]) -> Callable[[Scope, bool], Iterator[Part]]:
    merged: list[Callable] = []
    for step in steps:      # neighbouring constant texts become one
        if merged and hasattr(step, "constant") and hasattr(merged[-1], "constant"):
            merged[-1] = _text(merged[-1].constant + step.constant)
        else:
            merged.append(step)

    def run(scope: Scope, generated: bool) -> Iterator[Part]:
        for step in merged:
            yield from step(scope, generated)
    return run


def _loop(name: str, values: Callable, body: Callable) -> Callable[[Scope, bool], Iterator[Part]]:
    def run(scope: Scope, generated: bool) -> Iterator[Part]:
        for i, value in enumerate(values(scope)):
            yield from body(scope | {name: value, "loop": {"index": i + 1, "first": i == 0}}, generated)
    return run


def _choice(branches: list[tuple[Callable, Callable]]) -> Callable[[Scope, bool], Iterator[Part]]:
    def run(scope: Scope, generated: bool) -> Iterator[Part]:
        for test, body in branches:
            if test(scope):
                yield from body(scope, generated)
                return
    return run


def _generation(body: Callable) -> Callable[[Scope, bool], Iterator[Part]]:
    return lambda scope, generated: body(scope, True)


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]
                     ) -> Callable[[Scope], Iterator[Part]]:
    """The function that renders ``source``: from named values to (text, generated) parts."""
    pieces, at = [], 0
    for tag in _TAG.finditer(source):
        pieces += [("text", source[at:tag.start()]),
                   ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces = [p for p in [*pieces, ("text", source[at:])] if p != ("text", "")]

    def body(*ends: str) -> tuple[Callable, str]:
        steps: list[Callable] = []
        while pieces:
            kind, content = pieces.pop(0)
            word, _, rest = content.partition(" ")
            if kind == "text":
                steps.append(_text(content))
            elif kind == "value":
                steps.append(_output(_Values(content, filters).whole()))
            elif word in ends:
                return _sequence(steps), content
            elif word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.*)", rest, re.S)):
                steps.append(_loop(m[1], _Values(m[2], filters).whole(), body("endfor")[0]))
            elif word == "generation":
                steps.append(_generation(body("endgeneration")[0]))
            elif word == "if":
                branches, test = [], _Values(rest, filters).whole()
                while test:
                    part, end = body("elif", "else", "endif")
                    branches.append((test, part))
                    word, _, rest = end.partition(" ")
                    test = (_Values(rest, filters).whole() if word == "elif"
                            else _Constant(True) if word == "else" else None)
                steps.append(_choice(branches))
            else:
                raise TemplateError(f"unexpected {{% {content} %}}")
        if ends:
            raise TemplateError(f"missing {{% {ends[-1]} %}}")
        return _sequence(steps), ""

    render = body()[0]
    return lambda scope: render(scope, False)
