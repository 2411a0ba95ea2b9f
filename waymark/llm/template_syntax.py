"""AST nodes and parser for chat templates. See ``templates`` for the language reference."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

STRING_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
TOKEN_PATTERN = re.compile(
    rf"\s*(-?(?:\}}\}}|%\}})|{STRING_PATTERN}|\w+|[=!<>]=|[-+%~|.,=<>()\[\]])",
    re.DOTALL,
)
TAG_START = re.compile(r"(\{[{%#])(-?)")
COMMENT_END = re.compile(r"-?#\}")

ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
LITERALS = {"true": True, "false": False, "none": None}

# Operators from lowest to highest precedence.
PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox or fails to evaluate."""


class Constant(NamedTuple):
    """A literal or constant-folded value."""

    value: object


class Name(NamedTuple):
    """A variable reference."""

    name: str


class Apply(NamedTuple):
    """An operator or filter applied to its operands."""

    function: str
    arguments: tuple[Expression, ...]


class Conditional(NamedTuple):
    """A conditional expression that evaluates only the selected branch."""

    test: Expression
    then: Expression
    otherwise: Expression


class Emit(NamedTuple):
    """A statement that writes a value to the output."""

    value: Expression


class Set(NamedTuple):
    """A variable assignment."""

    name: str
    value: Expression


class If(NamedTuple):
    """An if/else statement."""

    test: Expression
    body: tuple[Statement, ...]
    otherwise: tuple[Statement, ...]


class Loop(NamedTuple):
    """A loop over the messages."""

    name: str
    body: tuple[Statement, ...]


class Generation(NamedTuple):
    """A block whose output is included in the loss mask."""

    body: tuple[Statement, ...]


Expression = Constant | Name | Apply | Conditional
Statement = Emit | Set | If | Loop | Generation


def parse(source: str) -> tuple[Statement, ...]:
    """Parse template source into its top-level statements."""
    parser = _Parser(source)
    body = parser.block()
    if parser.tokens:
        raise TemplateError(f"Unexpected {parser.tokens[0]!r}.")
    if parser.loops != 1 or not any(isinstance(statement, Loop) for statement in body):
        raise TemplateError(
            "A template needs exactly one loop over messages, at its top level."
        )
    return body


def _tokenise(source: str) -> Iterator[str | Emit]:
    """Yield ``Emit`` nodes for literal text and string tokens for tags."""
    pos = 0
    while tag := TAG_START.search(source, pos):
        text = source[pos : tag.start()]
        if text := text.rstrip() if tag[2] else text:
            yield Emit(Constant(text))
        pos, token = tag.end(), tag[1]
        if token == "{#":
            if not (comment_end := COMMENT_END.search(source, pos)):
                raise TemplateError("A comment is never closed.")
            pos, token = comment_end.end(), comment_end[0]
        else:
            while not token.endswith("}"):
                yield token
                if not (token_match := TOKEN_PATTERN.match(source, pos)):
                    raise TemplateError(
                        f"Cannot read the tag at {source[pos : pos + 20]!r}."
                    )
                pos, token = token_match.end(), token_match[1]
            yield token.removeprefix("-")
        if token.startswith("-"):
            pos = len(source) - len(source[pos:].lstrip())
    if source[pos:]:
        yield Emit(Constant(source[pos:]))


class _Parser:
    """Recursive descent parser for template tokens."""

    def __init__(self, source: str) -> None:
        self.tokens = deque(_tokenise(source))
        self.loops = 0

    def accept(self, *candidates: str) -> str | None:
        return (
            self.tokens.popleft()
            if self.tokens and self.tokens[0] in candidates
            else None
        )

    def expect(self, *expected_tokens: str) -> None:
        for expected in expected_tokens:
            if not self.accept(expected):
                actual = repr(self.tokens[0]) if self.tokens else "the end"
                raise TemplateError(f"Expected {expected!r}, but found {actual}.")

    def name(self) -> str:
        if not (token := self.tokens.popleft()).isidentifier():
            raise TemplateError(f"Unexpected {token!r}.")
        return token

    def block(self) -> tuple[Statement, ...]:
        """Parse until the end of input or a tag keyword that does not start a statement."""
        handlers = {
            "if": self.branch,
            "for": self.loop,
            "set": self.set,
            "generation": self.mask,
        }
        body = []
        while self.tokens:
            token = self.tokens.popleft()
            if token == "{{":
                body.append(Emit(self.expression("}}")))
            elif token != "{%":
                body.append(token)
            elif keyword := self.accept(*handlers):
                body.append(handlers[keyword]())
            else:
                break
        return tuple(body)

    def body(self, end_keyword: str) -> tuple[Statement, ...]:
        self.expect("%}")
        body = self.block()
        self.expect(end_keyword, "%}")
        return body

    def branch(self) -> If:
        test, body = self.expression("%}"), self.block()
        if self.accept("elif"):
            return If(test, body, (self.branch(),))
        if self.accept("else"):
            return If(test, body, self.body("endif"))
        self.expect("endif", "%}")
        return If(test, body, ())

    def loop(self) -> Loop:
        self.loops += 1
        name = self.name()
        self.expect("in", "messages")
        return Loop(name, self.body("endfor"))

    def set(self) -> Set:
        name = self.name()
        self.expect("=")
        return Set(name, self.expression("%}"))

    def mask(self) -> Generation:
        return Generation(self.body("endgeneration"))

    def expression(self, *closing_tokens: str) -> Expression:
        value = self.operation(0)
        if self.accept("if"):
            test = self.operation(0)
            value = Conditional(
                test,
                value,
                self.expression() if self.accept("else") else Constant(None),
            )
        self.expect(*closing_tokens)
        return value

    def operation(self, level: int) -> Expression:
        if level == len(PRECEDENCE):
            return self.suffixed(self.atom())
        if PRECEDENCE[level] == ("not",):
            is_negated = self.accept("not")
            return (
                Apply("not", (self.operation(level),))
                if is_negated
                else self.operation(level + 1)
            )
        left = self.operation(level + 1)
        while symbol := self.accept(*PRECEDENCE[level]):
            right = self.operation(level + 1)
            short_circuit = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuit.get(symbol) or Apply(symbol, (left, right))
        return left

    def suffixed(self, value: Expression) -> Expression:
        while symbol := self.accept(".", "[", "|"):
            if symbol == "|":
                value = Apply(self.name(), (value,))
            else:
                key = Constant(self.name()) if symbol == "." else self.expression("]")
                value = Apply("[]", (value, key))
        return value

    def atom(self) -> Expression:
        if self.accept("("):
            return self.expression(")")
        if self.accept("["):
            elements = [self.expression()]
            while self.accept(","):
                elements.append(self.expression())
            self.expect("]")
            return Apply("[,]", tuple(elements))
        if self.tokens[0].isdecimal():
            return Constant(int(self.tokens.popleft()))
        if self.tokens[0][0] in "'\"":
            escaped = self.tokens.popleft()[1:-1]
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: ESCAPES.get(m[1], m[1]), escaped)
            )
        name = self.name()
        return Constant(LITERALS[name]) if name in LITERALS else Name(name)
