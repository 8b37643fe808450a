"""Example pages, made up and labelled by hand, that the block classifier is trained on.

Each page is a list of (label, markup) pieces; 1 marks main text, 0 what stands around it.
"""

_LONG = "The council voted on Tuesday to rebuild the old harbour wall, which has leaked since the storms of last winter. "
_MORE = "Work starts in spring and should take about two years, the chief engineer told residents at a public meeting. "
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport and leisure</a></li></ul>'
_LINKS = '<ul><li><a href="/1">Ten walks along the northern coast</a></li><li><a href="/2">Why the ferry was late again this week</a></li></ul>'

LABELLED_PAGES = [
    [  # a news article with every usual region around it
        (0, f"<body><nav>{_MENU}</nav><div class='ad'>Buy two lamps and pay for one.</div>"),
        (1, f"<article><h1>Harbour wall to be rebuilt</h1><p>{_LONG * 3}</p><p>It is late.</p><p>{_MORE}</p><p>Yes.</p><p>{_LONG}<a href='/x'>the plan</a></p></article>"),
        (0, f"<aside>{_LINKS}<p>{_LONG}</p></aside><section class='comments'><h3>Comments</h3><p>{_MORE}</p><p>I agree.</p></section>"),
        (0, "<footer>&copy; Harbour News <a href='/terms'>Terms</a></footer></body>"),
    ],
    [  # a short article
        (0, f"<body><header><div>Harbour News</div>{_MENU}</header><div class='cookie-notice'><p>{_MORE}</p></div>"),
        (1, "<article><h1>Fog</h1><p>Ferries are late.</p></article>"),
        (0, "<div class='newsletter'><form><p>Get our letter every week.</p><label>Name</label></form></div><footer>Harbour News</footer></body>"),
    ],
    [  # plain divisions: words and links must tell
        (0, f"<body><div>{_MENU}</div><div><a href='/a'>Sign in</a> <a href='/b'>Help</a></div>"),
        (1, f"<div><h1>How to mend a net</h1><p>{_LONG * 2}</p><p>{_MORE * 2}</p><p>Pull it tight.</p><p>{_LONG}</p><p>{_MORE}</p></div>"),
        (0, f"<div>{_LINKS}</div><div>All rights reserved</div></body>"),
    ],
    [  # a page without a named article, with links in its text
        (0, f"<body><table><tr><td><a href='/'>Start</a></td><td><a href='/map'>Map of the site</a></td></tr></table>"),
        (1, f"<p>{_MORE}<a href='/y'>Read the minutes</a> {_LONG}</p><p>{_LONG}</p><ul><li>Bring a rope and a good knife.</li><li>{_MORE}</li></ul><p>{_LONG}</p>"),
        (0, f"<div>{_LINKS}</div><p><a href='/next'>Next page</a></p></body>"),
    ],
    [  # regions inside the article element
        (0, f"<body><div id='menu'>{_MENU}</div><main><div class='breadcrumbs'><a href='/'>Home</a> News</div>"),
        (1, f"<article><header><h1>A quiet year for the lighthouse</h1></header><p>{_LONG}</p><blockquote>It never sleeps.</blockquote>"),
        (0, f"<div class='share'>Share this</div><div class='related'>{_LINKS}</div>"),
        (1, f"<h2>Visitors</h2><p>{_MORE}</p><p>None came.</p>"),
        (0, f"<div class='sponsored'><p>{_LONG}</p></div>{_LINKS}"),
        (0, f"</article></main><div id='comments'><p>{_LONG * 2}</p></div><footer><p>{_MORE}</p></footer></body>"),
    ],
    [(1, f"<p>{_LONG}</p>")],
    [(1, "<p>Closed today.</p>")],
    [(1, "<article><p>It rained.</p></article>")],
    [  # nothing after the article, and links that are part of it
        (0, f"<nav>{_MENU}</nav>"),
        (1, f"<article><h1><a href='/fog'>Fog on the river</a></h1><p>{_LONG}</p><ul><li><a href='/boats'>Which boats are late</a></li><li><a href='/map'>A map</a></li></ul><p>{_MORE}</p><p>It is done.</p></article>"),
    ],
    [
        (0, f"<div class='site-header'>{_MENU}</div>"),
        (1, f"<main><h2><a href='/nets'>Nets</a></h2><p>{_LONG * 2}</p><p><a href='/knots'>Knots that hold</a></p><p>That is all.</p></main>"),
    ],
    [(1, f"<main><h1>Tides</h1><p>High at six.</p></main>"), (0, "<div class='popup'>Subscribe now</div>")],
]
