"""Parse the chat template language, a sandboxed subset of Jinja, into a syntax tree.

Supported tags are `{{ expression }}`, `{# comment #}`, `if`/`elif`/`else`, `generation`, and one top-level
`for ... in messages`. A `-` just inside a tag delimiter strips the adjacent whitespace. Expressions support strings,
integers, lists, `true`, `false`, the `OPERATORS`, `a if test else b` and the `FILTERS`. Names resolve to the caller's
constants or, inside the loop, to the `FIELDS`. Nothing else can be accessed or called, and templates are stateless.
"""

import operator
import re
from ast import literal_eval
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

FIELDS = {
    "message": ("role", "content"),
    "loop": ("index", "index0", "first", "last", "length"),
}
FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
# Ordered from lowest to highest precedence.
OPERATORS = [
    {"or": lambda a, b: a or b},
    {"and": lambda a, b: a and b},
    {"not": operator.not_},
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    | {"in": lambda a, b: a in b, "not in": lambda a, b: a not in b},
    {"+": operator.add, "-": operator.sub},
    {"~": lambda a, b: f"{a}{b}"},
    {"%": lambda a, b: operator.index(a) % b},
]

_STRING = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_TAG = re.compile(
    rf"""\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'"])*?\}}\}}|\{{%(?:{_STRING}|[^'"])*?%\}}""",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    name: str
    operands: tuple


@dataclass(frozen=True)
class Conditional:
    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order. `kind` is `generation`, `for`, or None for a plain block."""

    nodes: tuple
    kind: str | None = None


def parse(source: str, constants: Mapping[str, object]) -> Block:
    """Parse a template into a syntax tree, replacing the names in `constants` with their values."""
    return _Parser(source, {"true": True, "false": False, **constants}).block()[0]


def _tokens(source: str) -> Iterator[str | Constant]:
    """Tokenize a template, yielding literal text as `Constant` nodes and tag delimiters and contents as strings."""
    tags = _TAG.findall(source)
    for prev_tag, text, tag in zip(["", *tags], _TAG.split(source), [*tags, ""]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield Constant(text.rstrip() if tag[2:3] == "-" else text)
        if tag.startswith(("{{", "{%")):
            yield from [
                tag[:2],
                *_TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-")),
                tag[-2:],
            ]


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, object]):
        self._tokens = deque(_tokens(source))
        self._constants = constants
        self._fields: dict[str, tuple[str, ...]] = {}

    def block(self, *end_tags: str) -> tuple[Block, str | None]:
        """Parse nodes up to one of `end_tags`, and return the block and the name of the matched tag."""
        nodes = []
        while self._tokens:
            token = self._tokens.popleft()
            if token == "{{":
                nodes.append(self._expression("}}"))
            elif token != "{%":
                nodes.append(token)
            elif end_tag := self._take(*end_tags):
                return Block(tuple(nodes)), end_tag
            else:
                statement_parsers = {
                    "if": self._if,
                    "for": self._for,
                    "generation": self._generation,
                }
                nodes.append(statement_parsers[self._expect(*statement_parsers)]())
                self._expect("%}")
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return Block(tuple(nodes)), None

    def _if(self) -> Conditional:
        test = self._expression("%}")
        then, end_tag = self.block("elif", "else", "endif")
        if end_tag == "else":
            self._expect("%}")
            return Conditional(test, then, self.block("endif")[0])
        return Conditional(
            test, then, self._if() if end_tag == "elif" else Constant("")
        )

    def _for(self) -> Block:
        self._fields = {
            self._tokens.popleft(): FIELDS["message"],
            "loop": FIELDS["loop"],
        }
        for token in ("in", "messages", "%}"):
            self._expect(token)
        body, _ = self.block("endfor")
        self._fields = {}
        return Block(body.nodes, "for")

    def _generation(self) -> Block:
        self._expect("%}")
        return Block(self.block("endgeneration")[0].nodes, "generation")

    def _expression(self, terminator: str | None = None):
        node = self._operation(0)
        if self._take("if"):
            node = Conditional(
                self._operation(0),
                node,
                self._expression() if self._take("else") else Constant(""),
            )
        if terminator:
            self._expect(terminator)
        return node

    def _operation(self, precedence: int):
        if precedence == len(OPERATORS):
            node = self._atom()
            while self._take("|"):
                node = Apply(self._expect(*FILTERS), (node,))
            return node
        if "not" in OPERATORS[precedence]:
            return (
                Apply("not", (self._operation(precedence),))
                if self._take("not")
                else self._operation(precedence + 1)
            )
        node = self._operation(precedence + 1)
        while name := self._take(*OPERATORS[precedence]):
            node = Apply(name, (node, self._operation(precedence + 1)))
        return node

    def _atom(self):
        token = self._tokens.popleft()
        if token == "(":
            return self._expression(")")
        if token == "[":
            items = [self._expression()]
            while self._expect(",", "]") == ",":
                items.append(self._expression())
            return Apply("list", tuple(items))
        if re.fullmatch(_STRING, token, re.DOTALL):
            return Constant(literal_eval(token.replace("\n", r"\n")))
        if token.isdecimal():
            return Constant(int(token))
        if token in self._fields:
            return self._field(self._fields[token])
        if token in self._constants:
            return Constant(self._constants[token])
        raise TemplateError(f"{token!r} means nothing here")

    def _field(self, field_names: tuple[str, ...]) -> Field:
        if self._expect(".", "[") == ".":
            return Field(self._expect(*field_names))
        quoted_name = self._expect(
            *(quote + name + quote for name in field_names for quote in "'\"")
        )
        self._expect("]")
        return Field(quoted_name[1:-1])

    def _take(self, *expected: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in expected else None

    def _expect(self, *expected: str) -> str:
        if self._tokens[0] not in expected:
            raise TemplateError(
                f"expected {' or '.join(expected)}, not {self._tokens[0]!r}"
            )
        return self._tokens.popleft()
