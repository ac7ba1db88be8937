"""A small template language for conversations, compiled to Python closures.

    {{ expression }}                          writes a value
    {% for turn in turns %} ... {% endfor %}  repeats for each element
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}  marks what a model learns to write

Expressions know names, ``.field``, quoted text, ``+``, ``==``, ``!=``, ``not``,
``and``, ``or``, parentheses and filters after ``|``. Nothing else can be
reached: there are no calls, indexes or Python attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(==|!=|[()+|.])|([A-Za-z_]\w*))")

#: Turns an expression tree or a template tree into a closure; a constant is ("text", value).
_BINARY = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
           "and": lambda a, b: a and b, "or": lambda a, b: a or b}


class TemplateError(ValueError):
    """The template does not follow the language."""


def _tokens(source: str) -> list[str]:
    out, at, source = [], 0, source.rstrip()
    while at < len(source):
        match = _TOKEN.match(source, at)
        if not match:
            raise TemplateError(f"cannot read {source[at:]!r}")
        out.append(match[0].strip())
        at = match.end()
    return out


def _expression(tokens: list[str]):
    """Parse by precedence: or, and, not, comparison, +, filters."""
    def level(operators, below):
        def parse():
            left = below()
            while tokens and tokens[0] in operators:
                operator = tokens.pop(0)
                left = ("binary", operator, left, below())
            return left
        return parse

    def atom():
        if not tokens:
            raise TemplateError("an expression ends too early")
        token = tokens.pop(0)
        if token == "(":
            tree = either()
            if not tokens or tokens.pop(0) != ")":
                raise TemplateError("a parenthesis is not closed")
        elif token[0] in "'\"":
            tree = ("text", token[1:-1])
        elif token.isidentifier():
            tree = ("name", token)
        else:
            raise TemplateError(f"unexpected {token!r}")
        while tokens and tokens[0] in (".", "|"):
            kind = {".": "field", "|": "filter"}[tokens.pop(0)]
            if not tokens or not tokens[0].isidentifier():
                raise TemplateError("a name is missing")
            tree = (kind, tree, tokens.pop(0))
        return tree

    def negation():
        if tokens and tokens[0] == "not":
            tokens.pop(0)
            return ("not", negation())
        return compared()

    compared = level(("==", "!="), level(("+",), atom))
    either = level(("or",), level(("and",), negation))
    tree = either()
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r}")
    return tree


def parse_template(source: str) -> list:
    """The syntax tree: a list of ("text" | "value" | "for" | "if" | "generation", ...)."""
    body: list = []
    open_: list[tuple[str, list]] = [("", body)]
    at = 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            body.append(("text", source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            body.append(("value", _expression(_tokens(tag[1]))))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word in ("for", "if", "generation"):
            inner: list = []
            if word == "for":
                match = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)
                if not match:
                    raise TemplateError(f"cannot read {tag[0]!r}")
                body.append(("for", match[1], _expression(_tokens(match[2])), inner))
            elif word == "if":
                body.append(("if", _expression(_tokens(rest)), inner, []))
            else:
                body.append(("generation", inner))
            open_.append((word, inner))
            body = inner
        elif word == "else" and open_[-1][0] == "if":
            open_.pop()
            body = open_[-1][1][-1][3]
            open_.append(("else", body))
        elif word == "end" + open_[-1][0].replace("else", "if") and len(open_) > 1:
            open_.pop()
            body = open_[-1][1]
        else:
            raise TemplateError(f"{tag[0]!r} does not belong here")
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1][0]!r} is not closed")
    if source[at:]:
        body.append(("text", source[at:]))
    return body


def fold(tree, filters: Mapping[str, Callable[[str], str]]):
    """The expression with every part that holds only constants computed."""
    kind = tree[0]
    if kind in ("text", "name"):
        return tree
    if kind == "binary":
        left, right = fold(tree[2], filters), fold(tree[3], filters)
        if left[0] == right[0] == "text":
            return ("text", _BINARY[tree[1]](left[1], right[1]))
        return ("binary", tree[1], left, right)
    inner = fold(tree[1], filters)
    if kind == "filter" and tree[2] not in filters:
        raise TemplateError(f"unknown filter {tree[2]!r}")
    if inner[0] == "text" and kind == "not":
        return ("text", not inner[1])
    if inner[0] == "text" and kind == "filter":
        return ("text", filters[tree[2]](inner[1]))
    return (kind, inner, *tree[2:])


def _value(tree, filters) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "text":
        return lambda names, value=tree[1]: value
    if kind == "name":
        return lambda names, name=tree[1]: names[name]
    inner = _value(tree[2] if kind == "binary" else tree[1], filters)
    if kind == "binary":
        right, operator = _value(tree[3], filters), tree[1]
        if operator in ("and", "or"):  # the right side may not apply
            return lambda names: (inner(names) and right(names)) if operator == "and" else (inner(names) or right(names))
        return lambda names, join=_BINARY[operator]: join(inner(names), right(names))
    if kind == "not":
        return lambda names: not inner(names)
    if kind == "field":
        return lambda names, field=tree[2]: inner(names)[field]
    return lambda names, change=filters[tree[2]]: change(inner(names))


def _block(body: list, filters) -> Callable[[dict, list, list], None]:
    """A closure that appends texts to a list, and a pair of indexes into it for each generation."""
    steps = []
    for node in body:
        kind = node[0]
        if kind == "value":
            tree = fold(node[1], filters)
            node, kind = (tree, "text") if tree[0] == "text" else (node, kind)
            if kind == "text":
                steps.append(lambda names, out, marks, text=str(tree[1]): out.append(text))
            else:
                steps.append(lambda names, out, marks, value=_value(tree, filters): out.append(str(value(names))))
        elif kind == "text":
            steps.append(lambda names, out, marks, text=node[1]: out.append(text))
        elif kind == "for":
            def repeat(names, out, marks, name=node[1], many=_value(fold(node[2], filters), filters),
                       inner=_block(node[3], filters)):
                for one in many(names):
                    inner({**names, name: one}, out, marks)
            steps.append(repeat)
        elif kind == "if":
            test, then, other = fold(node[1], filters), _block(node[2], filters), _block(node[3], filters)
            if test[0] == "text":
                steps.append(then if test[1] else other)
            else:
                steps.append(lambda names, out, marks, test=_value(test, filters), then=then, other=other:
                             (then if test(names) else other)(names, out, marks))
        else:
            def marked(names, out, marks, inner=_block(node[1], filters)):
                start = len(out)
                inner(names, out, marks)
                marks.append((start, len(out)))
            steps.append(marked)

    def run(names, out, marks):
        for step in steps:
            step(names, out, marks)
    return run


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]):
    """A function of the template's names that returns the text and its generation spans in code points."""
    block = _block(parse_template(source), filters)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out: list[str] = []
        marks: list[tuple[int, int]] = []
        block(names, out, marks)
        ends = [0]
        for text in out:
            ends.append(ends[-1] + len(text))
        return "".join(out), [(ends[a], ends[b]) for a, b in marks]
    return render
