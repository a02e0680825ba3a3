"""Standard notice text for common licenses, as published by the license stewards."""

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free"
    " Software Foundation"
)
_GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, notice) pairs. A label may have multiple notices.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work",
    ),
    *((label, _GNU_NOTICE.format(name)) for label, name in _GNU_LICENSES.items()),
    *(
        (f"gpl-{version}.0", f"under the GNU General Public License, version {version}")
        for version in (2, 3)
    ),
    *(
        (f"cc-{code}-4.0", f"Licensed under CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
    *(
        (
            f"cc-{code}-4.0",
            f"licensed under a Creative Commons {name} 4.0 International License",
        )
        for code, name in _CREATIVE_COMMONS.items()
    ),
)

# License names that match anywhere in a text, mapped to their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
