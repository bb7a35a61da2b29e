"""Default templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A template for one variant of a licence notice.

    All `key_phrases` must appear in a document word for word, and a match is reported at the start
    of the first one. `text` contains the key phrases and their surrounding wording, which need not
    match exactly. If `text` is empty, the first key phrase is used instead.
    """

    label: str
    key_phrases: tuple[str, ...]
    text: str = ""


# Phrases that identify a licence on their own.
BASE_TEMPLATES = (
    LicenseTemplate("mit", ("under the MIT license",)),
    LicenseTemplate("apache-2", ("Apache License, Version 2",)),
    LicenseTemplate("cc-by-nc", ("CC BY-NC",)),
)

# Standard text of common licence notices, plus additional licence names.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        ("permission is hereby granted", "without restriction"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "bsd",
        ("redistribution and use in source and binary forms", "must retain"),
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    LicenseTemplate(
        "isc",
        ("permission to use", "with or without fee"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl-2",
        ("Mozilla Public License, v. 2",),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    LicenseTemplate(
        "unlicense",
        ("released into the public domain",),
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    LicenseTemplate("gpl", ("GNU General Public License",)),
    LicenseTemplate("lgpl", ("GNU Lesser General Public License",)),
    LicenseTemplate("agpl", ("GNU Affero General Public License",)),
    LicenseTemplate("cc-by-sa", ("CC BY-SA",)),
    LicenseTemplate("all-rights-reserved", ("all rights reserved",)),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
