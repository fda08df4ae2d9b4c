"""License notice templates matched by the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled license notice. Phrases in [brackets] are required; there must be at least one.

    ``base`` marks standalone phrases whose occurrences are counted separately from other matches.
    """

    label: str
    notice: str
    base: bool = False


# Standard license notice wording, labelled with a lower-case SPDX identifier where the wording
# identifies one unambiguously.
TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]", base=True),
    LicenseTemplate("gpl", "[General Public License]", base=True),
    LicenseTemplate("reserved", "[All rights reserved]", base=True),
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[Apache License 2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use] in source and binary forms, with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nc-nd", "[CC BY-NC-ND]"),
    LicenseTemplate("cc-by-nc-sa", "[CC BY-NC-SA]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0]"),
    LicenseTemplate("gfdl", "GNU [Free Documentation License]"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseTemplate("gpl-3.0", "[GNU General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "[with or without fee] [is hereby granted]",
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate("mit", "under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
