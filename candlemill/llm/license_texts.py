"""Reference phrases and notices for licence detection."""

# (label, phrase) pairs for phrases that explicitly name a licence.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, excerpt) pairs with distinctive text from standard public licence notices.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    (
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
