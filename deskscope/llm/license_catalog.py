"""Catalogs of reference license texts: a built-in set of common licenses, or a user-supplied directory."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.session import create_literal_df

# Templates for one-line license notices.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "This software is licensed under {}.",
)

# License names to substitute into the notice templates, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "ISC": ("ISC",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT",),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _built_in_texts() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, names in LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in names:
            for name_variant in (
                name,
                f"the {name}",
                f"the {name} License",
                f"a {name} License",
            ):
                yield from (
                    (license_id, template.format(name_variant))
                    for template in NOTICE_TEMPLATES
                )
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        name = f"{path.stem} License"
        terms = path.read_text(encoding="utf-8")
        for title in ("", name, f"The {name}", f"The {name} ({path.stem})"):
            yield path.stem, f"{title}\n{terms}"


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for short permissive licenses, standard headers and one-line notices."""
    rows = [
        {"license_id": license_id, "text": text}
        for license_id, text in _built_in_texts()
    ]
    return create_literal_df(spark, rows, "license_id string, text string")


def read_catalog(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, named ``<license_id>`` or ``<license_id>.txt``."""
    files = spark.read.text(license_dir, wholetext=True)
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))
