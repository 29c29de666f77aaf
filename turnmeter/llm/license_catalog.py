"""Licence families with their common names and standard notices, and a synthetic training data generator."""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    label: str
    names: Sequence[str]
    notices: Sequence[str] = ()

    @property
    def templates(self) -> list[str]:
        return [*self.names, *self.notices]


def _gnu_family(label: str, title: str, subject: str) -> LicenseFamily:
    notice = (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {title}"
        " as published by the Free Software Foundation."
    )
    return LicenseFamily(
        label,
        [title, f"GNU {label}", f"{label}-2.0", f"{label}-3.0", f"{label}v3"],
        [notice],
    )


def _creative_commons_family(terms: str, title: str) -> LicenseFamily:
    names = [
        f"CC {terms}",
        f"Creative Commons {title}",
        f"creativecommons.org/licenses/{terms.lower()}",
    ]
    return LicenseFamily(f"CC-{terms}", names)


LICENSE_FAMILIES = (
    LicenseFamily(
        "MIT",
        ["MIT License", "MIT Licence", "Expat License"],
        [
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction.',
        ],
    ),
    LicenseFamily(
        "Apache",
        [
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
            "apache.org/licenses/LICENSE-2.0",
        ],
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
            " compliance with the License."
        ],
    ),
    LicenseFamily(
        "BSD",
        ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met."
        ],
    ),
    _gnu_family("GPL", "GNU General Public License", "program"),
    _gnu_family("LGPL", "GNU Lesser General Public License", "library"),
    _gnu_family("AGPL", "GNU Affero General Public License", "program"),
    LicenseFamily(
        "MPL",
        ["Mozilla Public License", "MPL-2.0"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        ],
    ),
    _creative_commons_family("BY", "Attribution"),
    _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    _creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    LicenseFamily(
        "public-domain",
        ["CC0", "Unlicense", "Public Domain Dedication"],
        [
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
        ],
    ),
    LicenseFamily(
        "proprietary",
        [],
        [
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ],
    ),
)

# Common phrasings of a licence declaration.
PHRASINGS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under a {}; additional terms may apply.",
    "All rights reserved. Use of this source code is governed by the {}.",
)
VERSIONS = (
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International License",
    ", version 2",
    ", Version 2.0",
    ", version 3",
)

# Hard negatives: text that shares words with a notice but declares none of the listed licences.
OTHER_LICENSES = (
    "Eclipse Public License",
    "Boost Software License",
    "Open Font License",
    "same terms",
    "License",
)
HARD_NEGATIVES = (
    "She studied at MIT and then taught there.",
    "Er kam mit dem Zug.",
    "The Apache web server runs on GNU and BSD systems.",
    "Mozilla makes a browser for the general public.",
    "You need a license to fish in the lake.",
    "All seats are reserved, and all members have equal rights.",
    "The domain is open to the public.",
    "The House of Commons praised the creative work.",
    "The attribution of this work is disputed by scholars in SA, NC and ND.",
    "A copy of this publication is free of charge.",
    "The new version of the software was released with its source code and documentation.",
    "Permission was granted, provided that the talks stay confidential.",
)
# Stop words that appear in notices but carry no signal on their own.
COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "a",
    "is",
    "this",
    "that",
    "it",
    "by",
    "with",
    "as",
    "or",
    "all",
    "are",
)


def generate_training_examples(
    families: Sequence[LicenseFamily], per_family: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) pairs: ``per_family`` for each family, and three times as many for ``unknown``."""
    rng = random.Random(seed)
    for _ in range(per_family):
        yield UNKNOWN, " ".join(rng.sample(COMMON_WORDS, rng.choice([0, 1, 4, 12])))
    unknown_family = LicenseFamily(UNKNOWN, OTHER_LICENSES, HARD_NEGATIVES)
    for family in (*families, unknown_family, unknown_family):
        for _ in range(per_family):
            paragraph = rng.choice(family.templates)
            if paragraph in family.names:
                paragraph = rng.choice(PHRASINGS).format(
                    paragraph + rng.choice(VERSIONS)
                )
            elif len(words := paragraph.split()) > 12:
                paragraph = " ".join(word for word in words if rng.random() > 0.1)
            copyright_prefix = (
                f"Copyright (c) {rng.randrange(2018, 2026)} The Authors. "
                if rng.random() < 0.3
                else ""
            )
            yield family.label, copyright_prefix + paragraph
