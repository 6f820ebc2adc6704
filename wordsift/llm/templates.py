"""A small template language, compiled to Python closures.

Text stands for itself; ``{{ value }}`` inserts a value and ``{% ... %}`` is a tag:

* ``for name in values`` ... ``endfor``, inside which ``loop.first``, ``loop.last`` and ``loop.index`` exist,
* ``if value`` ... ``elif value`` ... ``else`` ... ``endif``,
* ``generation`` ... ``endgeneration``: what it renders is marked as generated.

A value is a name, a string in quotes, a whole number, ``true``, ``false`` or
``none``, joined by ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and brackets;
``a.b`` is the entry ``b`` of the mapping ``a``, and ``a | f`` applies the filter
``f``.  Templates are sandboxed: they reach the mappings and filters that they are
given, and no attribute or function of Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|.()]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t"}
CONSTANTS = {"true": True, "false": False, "none": None}
KEYWORDS = {"and", "or", "not", "in"}

Filters = Mapping[str, Callable[[Any], Any]]
Value = Callable[[dict], Any]


class TemplateError(ValueError):
    """The template isn't well formed, or uses a name that it wasn't given."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """``kind`` is an operator, ``.`` for an entry or ``|`` for a filter, whose name is then ``name``."""

    kind: str
    parts: tuple
    name: str = ""


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    values: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    """Branches of a condition and a body each; the last may have a true constant."""

    branches: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b}


class ValueParser:
    """Parses what stands inside one tag."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            m = TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of ``wanted``."""
        if self.tokens and self.tokens[0][0] != "string" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name" or self.tokens[0][1] in KEYWORDS:
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Any:
        value = self.value()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return value

    def value(self, levels: tuple = (("or",), ("and",), ("not",), ("==", "!="), ("+",))) -> Any:
        """Operators bind more tightly from level to level."""
        if not levels:
            return self.entry()
        if levels[0] == ("not",):
            return fold(Operation("not", (self.value(levels),))) if self.take("not") else self.value(levels[1:])
        left = self.value(levels[1:])
        while sign := self.take(*levels[0]):
            left = fold(Operation(sign, (left, self.value(levels[1:]))))
        return left

    def entry(self) -> Any:
        if self.take("("):
            value = self.value()
            if not self.take(")"):
                raise TemplateError(f"a bracket isn't closed in {self.source!r}")
        elif self.tokens and self.tokens[0][0] == "string":
            value = Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), self.tokens.pop(0)[1][1:-1], flags=re.S))
        elif self.tokens and self.tokens[0][0] == "number":
            value = Constant(int(self.tokens.pop(0)[1]))
        else:
            name = self.name()
            value = Constant(CONSTANTS[name]) if name in CONSTANTS else Name(name)
        while sign := self.take(".", "|"):
            value = Operation(sign, (value,), self.name())
        return value


def fold(node: Operation) -> Any:
    """A constant if all parts are constants."""
    if all(isinstance(p, Constant) for p in node.parts):
        return Constant(OPERATIONS[node.kind](*(p.value for p in node.parts)))
    return node


def parse(source: str) -> tuple:
    """The template's syntax tree, with constants folded and neighbouring text joined."""
    parts = PARTS.split(source)[::-1]
    return parse_body(parts, ())[0]


def parse_body(parts: list[str], ends: tuple[str, ...]) -> tuple[tuple, str]:
    """The nodes up to a tag that begins with one of ``ends``, and that tag."""
    body: list = []
    while parts:
        part = parts.pop()
        if part.startswith(("{{", "{%")) and not PARTS.fullmatch(part):
            raise TemplateError(f"a tag isn't closed in {part[:80]!r}")
        if part.startswith("{{"):
            add(body, Output(ValueParser(part[2:-2]).whole()))
        elif not part.startswith("{%"):
            add(body, Output(Constant(part)))
        else:
            tag = part[2:-2].strip()
            word = tag.partition(" ")[0]
            if word in ends:
                return tuple(body), tag
            add(body, parse_tag(word, tag[len(word):], parts))
    if ends:
        raise TemplateError(f"{' or '.join(ends)} is missing")
    return tuple(body), ""


def parse_tag(word: str, rest: str, parts: list[str]) -> Any:
    if word == "generation":
        return Generation(parse_body(parts, ("endgeneration",))[0])
    if word == "for":
        head = ValueParser(rest)
        name = head.name()
        if not head.take("in"):
            raise TemplateError(f"'in' is missing in {rest!r}")
        return Loop(name, head.whole(), parse_body(parts, ("endfor",))[0])
    if word == "if":
        branches, tag = [], f"elif {rest}"
        while tag != "endif":
            test = ValueParser(tag[4:]).whole() if tag.startswith("elif") else Constant(True)
            last = tag == "else"
            body, tag = parse_body(parts, ("endif",) if last else ("elif", "else", "endif"))
            branches.append((test, body))
        branches = [b for b in branches if not isinstance(b[0], Constant) or b[0].value]
        always = next((k for k, b in enumerate(branches) if isinstance(b[0], Constant)), len(branches))
        return Choice(tuple(branches[:always + 1]))
    raise TemplateError(f"unknown tag {word!r}")


def add(body: list, node: Any) -> None:
    """Append a node; text after text becomes one, and a condition known to hold becomes its body."""
    if isinstance(node, Choice) and (not node.branches or isinstance(node.branches[0][0], Constant)):
        for inner in node.branches[0][1] if node.branches else ():
            add(body, inner)
    elif isinstance(node, Output) and isinstance(node.value, Constant):
        text = shown(node.value.value)
        if body and isinstance(body[-1], Output) and isinstance(body[-1].value, Constant):
            text = body.pop().value.value + text
        if text:
            body.append(Output(Constant(text)))
    else:
        body.append(node)


def shown(value: Any) -> str:
    return "" if value is None else str(value)


@dataclass
class Rendered:
    """Text under construction, and the spans of it that were generated."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def compile_value(node: Any, filters: Filters) -> Value:
    if isinstance(node, Constant):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        def look_up(names: dict, name: str = node.name) -> Any:
            if name not in names:
                raise TemplateError(f"unknown name {name!r}")
            return names[name]
        return look_up
    parts = [compile_value(p, filters) for p in node.parts]
    first, second = parts[0], parts[-1]
    if node.kind == "|":
        if node.name not in filters:
            raise TemplateError(f"unknown filter {node.name!r}")
        return lambda names, f=filters[node.name]: f(first(names))
    if node.kind == ".":
        def entry(names: dict, name: str = node.name) -> Any:
            value = first(names)
            if not isinstance(value, dict):
                raise TemplateError(f"{name!r} isn't an entry of a mapping")
            return value.get(name)
        return entry
    if node.kind == "and":
        return lambda names: first(names) and second(names)
    if node.kind == "or":
        return lambda names: first(names) or second(names)
    operation = OPERATIONS[node.kind]
    return (lambda names: operation(first(names))) if len(parts) == 1 else lambda names: operation(first(names), second(names))


def compile_body(body: tuple, filters: Filters) -> Callable[[dict, Rendered], None]:
    steps = [compile_node(node, filters) for node in body]

    def run(names: dict, out: Rendered) -> None:
        for step in steps:
            step(names, out)

    return run


def compile_node(node: Any, filters: Filters) -> Callable[[dict, Rendered], None]:
    if isinstance(node, Output):
        if isinstance(node.value, Constant):
            return lambda names, out, text=node.value.value: out.write(text)
        value = compile_value(node.value, filters)
        return lambda names, out: out.write(shown(value(names)))
    if isinstance(node, Generation):
        inner = compile_body(node.body, filters)

        def generation(names: dict, out: Rendered) -> None:
            start = out.length
            inner(names, out)
            out.generated.append((start, out.length))
        return generation
    if isinstance(node, Loop):
        values, inner = compile_value(node.values, filters), compile_body(node.body, filters)

        def loop(names: dict, out: Rendered) -> None:
            all_values = values(names)
            for k, value in enumerate(all_values):
                inner({**names, node.name: value, "loop": {"first": k == 0, "last": k == len(all_values) - 1, "index": k + 1}}, out)
        return loop
    branches = [(compile_value(test, filters), compile_body(body, filters)) for test, body in node.branches]

    def choose(names: dict, out: Rendered) -> None:
        for test, inner in branches:
            if test(names):
                return inner(names, out)
    return choose


def compile_template(source: str, filters: Filters | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names and their values to the rendered text and the spans of it that were generated."""
    body = compile_body(parse(source), filters or {})

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        body(names, out)
        return "".join(out.parts), out.generated

    return render
