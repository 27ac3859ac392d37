"""Standard notice templates for common licenses in their official wording, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name}"""
_FSF_CLAUSE = "as published by the Free Software Foundation"
_OR_LATER_CLAUSE = "or (at your option) any later version"

_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Aliases used in notices that only reference a license by name.
_SHORT_NAMES = {
    "MIT": ("MIT", "MIT License"),
    "ISC": ("ISC", "ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause", "BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License"),
    "Apache-2.0": ("Apache 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License, version 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}


def _generate_name_notices(license_id: str, name: str) -> Iterator[tuple[str, str]]:
    """Yield short notices that reference a license by name. One-word names need extra context."""
    yield license_id, f"License: {name}"
    if " " in name:
        yield license_id, f"under the {name}"
    else:
        yield from (
            (license_id, f"{verb} under {name}") for verb in ("licensed", "released")
        )


def _generate_gnu_notices(
    family: str, name: str, version: str
) -> Iterator[tuple[str, str]]:
    """Yield GNU notices. Short notices without "only" or "or later" get the unsuffixed SPDX id."""
    license_id = f"{family}-{float(version)}"
    grant = _GNU.format(name=name)
    only_id = f"{license_id}-only"
    or_later_id = f"{license_id}-or-later"
    yield only_id, f"{grant} {_FSF_CLAUSE}, version {version} of the License."
    yield only_id, f"{grant} version {version} {_FSF_CLAUSE}."
    yield or_later_id, f"{grant} {_FSF_CLAUSE}, either version {version} of the License, {_OR_LATER_CLAUSE}."
    yield or_later_id, f"under the {name}, version {version} {_OR_LATER_CLAUSE}"
    for alias in (name, f"GNU {family}", family):
        for suffix in ("", " only", " or later"):
            versioned_name = f"{alias} v{version}{suffix}"
            yield from _generate_name_notices(
                license_id + suffix.replace(" ", "-"), versioned_name
            )


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield "MIT", _MIT
    yield "ISC", _ISC
    yield "BSD-2-Clause", _BSD
    yield "BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT}"
    yield "Apache-2.0", _APACHE
    yield "MPL-2.0", _MOZILLA
    yield "Unlicense", _UNLICENSE
    yield "CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id, names in _SHORT_NAMES.items():
        for name in names:
            yield from _generate_name_notices(license_id, name)
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield from _generate_gnu_notices(family, name, version)
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in ("3.0", "4.0"):
            yield from _generate_name_notices(
                f"CC-{variant}-{version}", f"CC {variant} {version}"
            )
            yield f"CC-{variant}-{version}", f"Creative Commons {terms} {version}"


TEMPLATES: tuple[tuple[str, str], ...] = tuple(_generate_notices())
