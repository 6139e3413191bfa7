"""A small template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value. The statements are ``{% for x in xs %}``,
``{% if c %}``, ``{% elif c %}``, ``{% else %}``, ``{% generation %}`` around what a
model is to learn to write, and an ``end...`` for each block. Expressions know
strings, numbers, names, fields (``m.role``), comparisons, ``in``, ``and``, ``or``,
``not``, ``+``, ``a if c else b`` and filters (``m.text | escape``). There are no
calls, imports or Python attributes, so a template can read nothing but its input.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: Rendered text with whether it belongs to a generation block; None after each round of an outer loop.
Piece = tuple[str, bool] | None
Value = Callable[[dict], Any]
Render = Callable[[dict, bool], Iterator[Piece]]

OPERATORS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b, ast.Add: operator.add, ast.Not: operator.not_,
}


class TemplateError(ValueError):
    pass


def fold(node: ast.expr) -> ast.expr:
    """The same expression with every part that has only constants computed."""
    for name, child in ast.iter_fields(node):
        if isinstance(child, ast.expr):
            setattr(node, name, fold(child))
        elif isinstance(child, list):
            setattr(node, name, [fold(c) if isinstance(c, ast.expr) else c for c in child])
    parts = [c for c in ast.iter_child_nodes(node) if isinstance(c, ast.expr)]
    if parts and all(isinstance(c, ast.Constant) for c in parts):
        return ast.Constant(value_of(node, {})({}))
    return node


def value_of(node: ast.expr, filters: dict[str, Callable]) -> Value:
    """A closure that computes an expression from the template's variables."""
    sub = lambda n: value_of(n, filters)
    match node:
        case ast.Constant(value=value) if value is None or isinstance(value, str | int | float):
            return lambda names: value
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=of, attr=field):
            of = sub(of)
            return lambda names: of(names)[field]
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            left, apply = sub(left), filters[name]
            return lambda names: apply(left(names))
        case ast.BinOp(left=left, op=ast.Add(), right=right) | ast.Compare(left=left, ops=[_], comparators=[right]):
            act = OPERATORS.get(type(node.op if isinstance(node, ast.BinOp) else node.ops[0]))
            left, right = sub(left), sub(right)
            if act:
                return lambda names: act(left(names), right(names))
        case ast.BoolOp(op=op, values=values):
            values, stop = [sub(v) for v in values], isinstance(op, ast.Or)

            def either(names: dict) -> Any:
                for value in values:
                    if bool(found := value(names)) == stop:
                        break
                return found

            return either
        case ast.UnaryOp(op=ast.Not(), operand=of):
            of = sub(of)
            return lambda names: not of(names)
        case ast.IfExp(test=test, body=yes, orelse=no):
            test, yes, no = sub(test), sub(yes), sub(no)
            return lambda names: yes(names) if test(names) else no(names)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as e:
        raise TemplateError(f"can't read {source.strip()!r}") from e


def parse(source: str) -> list[tuple]:
    """The syntax tree: nested lists of ("text" | "write" | "for" | "if" | "generation", ...)."""
    tokens = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)[::-1]

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while tokens:
            token = tokens.pop()
            if token.startswith("{{"):
                nodes.append(("write", expression(token[2:-2])))
            elif not token.startswith("{%"):
                nodes.append(("text", token))
            else:
                statement = token[2:-2].strip()
                word, _, rest = statement.partition(" ")
                if word in ends:
                    return nodes, statement
                if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)):
                    nodes.append(("for", m[1], expression(m[2]), block("endfor")[0]))
                elif word == "generation":
                    nodes.append(("generation", block("endgeneration")[0]))
                elif word == "if":
                    branches, test = [], expression(rest)
                    while True:
                        body, end = block("elif", "else", "endif")
                        branches.append((test, body))
                        if end == "endif":
                            break
                        test = expression(end[4:]) if end.startswith("elif") else ast.Constant(True)
                    nodes.append(("if", branches))
                else:
                    raise TemplateError(f"unknown statement: {statement}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return block()[0]


def simplify(nodes: list[tuple]) -> list[tuple]:
    """Constants folded, decided branches chosen, neighbouring texts joined."""
    out: list[tuple] = []
    for kind, *rest in nodes:
        found = [(kind, *rest)]
        if kind == "write" and isinstance(value := fold(rest[0]), ast.Constant):
            found = [("text", str(value.value))]
        elif kind == "for":
            found = [("for", rest[0], fold(rest[1]), simplify(rest[2]))]
        elif kind == "generation":
            found = [("generation", simplify(rest[0]))]
        elif kind == "if":
            branches = []
            for test, body in rest[0]:
                test = fold(test)
                if not isinstance(test, ast.Constant) or test.value:
                    branches.append((test, simplify(body)))
                if isinstance(test, ast.Constant) and test.value:
                    break
            always = branches and isinstance(branches[0][0], ast.Constant)
            found = branches[0][1] if always else [("if", branches)] if branches else []
        for node in found:
            if node[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + node[1])
            elif node != ("text", ""):
                out.append(node)
    return out


def generate(nodes: list[tuple], filters: dict[str, Callable], outer: bool = True) -> Render:
    """One closure that renders the nodes in turn."""

    def one(kind: str, *rest: Any) -> Render:
        if kind == "text":
            text = rest[0]
            return lambda names, learn: iter([(text, learn)])
        if kind == "write":
            value = value_of(rest[0], filters)
            return lambda names, learn: iter([(str(value(names)), learn)])
        if kind == "generation":
            body = generate(rest[0], filters, False)
            return lambda names, learn: body(names, True)
        if kind == "if":
            branches = [(value_of(test, filters), generate(body, filters, outer)) for test, body in rest[0]]
            return lambda names, learn: next((body(names, learn) for test, body in branches if test(names)), iter(()))
        variable, items, body = rest[0], value_of(rest[1], filters), generate(rest[2], filters, False)

        def loop(names: dict, learn: bool) -> Iterator[Piece]:
            for k, item in enumerate(items(names)):
                yield from body(names | {variable: item, "loop": {"index": k + 1, "first": k == 0}}, learn)
                if outer:
                    yield None

        return loop

    parts = [one(*node) for node in nodes]

    def render(names: dict, learn: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(names, learn)

    return render


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from a conversation's messages, read one by one, to the pieces of its formatted text."""
    render = generate(simplify(parse(source)), filters)
    return lambda messages: render({"messages": messages}, False)
