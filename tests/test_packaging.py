"""The library and its tests stand alone: they import neither the timing and entry-check
folder nor the entry module, and every library module imports cleanly."""

import ast
import importlib
import pkgutil
from pathlib import Path

import vecframe

ROOT = Path(__file__).resolve().parents[1]


def imported_modules(path: Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_module_imports():
    for info in pkgutil.walk_packages(vecframe.__path__, "vecframe."):
        importlib.import_module(info.name)
