"""Known licences as (license, text) rows: a built-in catalogue and a reader for a directory of additional texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SPDX identifiers mapped to the aliases used in licence notices.
_LICENSE_NAMES = {
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "ISC": (),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": (),
}
_GNU_LICENSES = {
    "GPL": ("General Public License", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Phrases that precede and follow the licence name in a one-line notice.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")
_NOTICE_SUFFIXES = ("", "License")

# The per-file header recommended by the GNU licences, and its two common endings.
_GNU_HEADER_TEMPLATE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published
by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more details.

You should have received a copy of the GNU {title} along with this {work}. If not, {ending}
"""
_GNU_ENDINGS = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)

# Notices that do not refer to a specific licence.
_OTHER_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("LicenseRef-Public-Domain", "This work is in the public domain."),
    ("LicenseRef-Public-Domain", "Released into the public domain."),
)


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the one-line notices of common licences, the GNU headers, and the standard texts in ``license_texts``."""
    licenses, texts = zip(
        *_OTHER_NOTICES, *_iter_notices(), *_iter_gnu_headers(), *_iter_standard_texts()
    )
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read licences from a directory of ``<license>.txt`` files, the layout used by the SPDX licence list."""
    files = spark.read.text(str(directory), wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _LICENSE_NAMES.items()
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = (
                f"GNU {title}, version {short_version}",
                f"GNU {title} v{version}",
                f"{family}v{short_version}",
            )
            yield f"{family}-{version}", aliases
            yield f"{family}-{version}-only", ()
            yield f"{family}-{version}-or-later", tuple(
                f"{alias} or later" for alias in aliases
            )
    for code, (version, scope) in itertools.product(_CC_LICENSES, _CC_VERSIONS.items()):
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        yield f"CC-{code}-{version}", (f"Creative Commons {terms} {version} {scope}",)


def _iter_notices() -> Iterator[tuple[str, str]]:
    for license_id, aliases in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for parts in itertools.product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            _NOTICE_ARTICLES,
            (license_id, *aliases),
            _NOTICE_SUFFIXES,
        ):
            yield license_id, " ".join(parts)


def _iter_gnu_headers() -> Iterator[tuple[str, str]]:
    for family, (title, versions) in _GNU_LICENSES.items():
        for version, work, ending in itertools.product(
            versions, ("program", "library"), _GNU_ENDINGS
        ):
            header = _GNU_HEADER_TEMPLATE.format(
                work=work, title=title, number=version.removesuffix(".0"), ending=ending
            )
            yield f"{family}-{version}-or-later", header


def _iter_standard_texts() -> Iterator[tuple[str, str]]:
    """Yield each bundled licence text without a title and with each common title variant."""
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        license_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, f"{title}\n{text}"
