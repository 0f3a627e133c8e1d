"""Licence notice templates used by the licence scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template for the licence ``label``. Braces in ``text`` mark its key phrases.

    A document must contain every key phrase at the same relative word offsets to match. The other
    words only raise the score. Matching ignores case and punctuation.
    """

    label: str
    text: str


# The shortest common notice for each of three widely used licences.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "Released {under the MIT License}"),
    LicenseTemplate("apache-2", "Licensed under the {Apache License, Version 2}.0"),
    LicenseTemplate("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
)

_FSF_PUBLISHED_CLAUSE = "as published by the Free Software Foundation, either"

# Short notices, SPDX tags and the opening words of the official licence texts.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "{software and associated documentation files}",
    ),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("apache-2", "http://www.{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "gpl-2", "Licensed under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate(
        "gpl-2", f"{{GNU General Public License}} {_FSF_PUBLISHED_CLAUSE} {{version 2}}"
    ),
    LicenseTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate(
        "gpl-3", "Licensed under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate(
        "gpl-3", f"{{GNU General Public License}} {_FSF_PUBLISHED_CLAUSE} {{version 3}}"
    ),
    LicenseTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl-3", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License, v. 2}.0"
    ),
    LicenseTemplate("mpl-2", "{Mozilla Public License Version 2}.0"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenseTemplate("cc-by", "Licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by", "{Creative Commons Attribution 4.0} International License"
    ),
    LicenseTemplate("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "{Creative Commons Attribution-ShareAlike} 4.0 International License",
    ),
    LicenseTemplate("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "{Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
