"""Web pages, made up to learn from: ``data-main`` says which elements are the page's main text and which within them are not."""

PAGES = [
    # A news page with an element for each part.
    """<html><head><title>River rises</title></head><body><header class="site-header"><a href="/">The Daily Ferry</a><nav><ul><li><a href="/n">News
</a></li><li><a href="/s">Sport</a></li><li><a href="/w">Weather</a></li></ul></nav></header><div class="breadcrumbs"><a href="/">Home</a> &gt;
<a href="/n">News</a></div><main><article data-main="yes"><h1>River rises after a week of rain</h1><p>The river rose by two metres on Tuesday, and the
lower bridge was closed to lorries.</p><p>Engineers expect the water to fall again before the weekend.</p><div class="ad" data-main="no">Boots for every
weather. Order now!</div><h2>Farmers wait</h2><p>Fields along the banks stay under water, so nobody can sow this month.</p><p>Ask again in May.</p>
</article><section id="comments"><h3>3 comments</h3><div class="comment"><p>My cellar is full of water again, and the town does nothing about it.</p></div>
<div class="comment"><p>Same here. Thanks for the report!</p></div></section></main><aside><h3>Most read</h3><ul><li><a href="/1">Ferry sold</a></li><li>
<a href="/2">New school opens its doors</a></li></ul></aside><footer><p>&copy; 2024 The Daily Ferry. All rights reserved.</p></footer></body></html>""",
    # A blog built from nothing but div elements.
    """<body><div id="header"><div class="logo">Slow Bread</div><p>A baker's notes since 2009.</p></div><div id="menu"><a href="/">Start</a> <a href="/about">
About me</a> <a href="/contact">Contact</a></div><div id="wrap"><div class="post" data-main="yes"><h2>Why dough needs time</h2><div class="entry"><p>Flour
takes up water slowly. If you knead at once, you work against it.</p><p>So mix, cover the bowl, and leave it for an hour.</p><ul><li>500 g flour</li><li>350 g
water</li><li>10 g salt</li></ul><p>Then fold.</p></div><div class="sharing" data-main="no">Share this: <a href="/f">Mail</a></div></div><div class="replies">
<h3>What readers say</h3><p>I tried this yesterday and my whole family loved the loaf.</p><p>How long may it rest in the fridge?</p></div><div id="sidebar"><div
class="widget"><h3>Newsletter</h3><p>Get a new recipe every Sunday, free of charge.</p></div><div class="widget"><h3>Archive</h3><ul><li><a href="/m">March
</a></li><li><a href="/a">April</a></li></ul></div></div></div><div id="footer">Copyright Slow Bread &middot; <a href="/i">Imprint</a></div></body>""",
    # An old page laid out with a table, without any names.
    """<html><body><table><tr><td colspan=2><b>Association of Lighthouse Friends</b></td></tr><tr><td><a href=a.htm>Home</a><br><a href=b.htm>Towers</a><br>
<a href=c.htm>Join us</a><br><a href=d.htm>Links</a></td><td data-main="yes"><h1>The tower on the north cape</h1><p>The tower was built in 1871 from stone that ships
carried across the bay.<p>Its lamp burned oil until 1923. Since then it has run on mains power, and nobody lives there any more.<p>Visitors may climb it in summer.
</td></tr><tr><td colspan=2><a href=m.htm>Write to the webmaster</a></td></tr></table></body></html>""",
    # A notice and a consent dialog before a short article.
    """<body><div class="notice" role="alert">Our office is closed on Monday. Please call on Tuesday instead.</div><div id="cookie-consent"><p>We use cookies to
make this site better for you. Read our privacy policy to learn more.</p><a href="/ok">Accept</a></div><nav class="topnav"><a href="/">Home</a><a href="/p">Prices</a>
</nav><div class="content"><h1 data-main="yes">Winter opening hours</h1><p data-main="yes">From November on the pool opens at nine and closes at six.</p></div><footer>
<p>Town Baths, 4 Mill Lane. Phone 555 0100.</p></footer></body>""",
    # Comments inside the article element, longer than the article.
    """<body><nav><ul><li><a href="/a">Films</a></li><li><a href="/b">Books</a></li></ul></nav><article><header data-main="yes"><h1>A quiet film about snow</h1></header>
<p data-main="yes">Little happens in it, and that is its strength.</p><section class="responses"><h2>Responses</h2><p>I disagree completely. I fell asleep after half
an hour, and so did everybody around me in the cinema.</p><p>The camera work alone is worth the ticket, if you ask me, and the music is even better than that.</p><p>Has
anybody read the novel it is based on?</p><form action="/r"><p>Leave a reply. Your address will not be published.</p><label>Name</label><input name=n></form></section>
<footer><p>Filed under: <a href="/t">drama</a></p></footer></article><footer>&copy; Reel Notes</footer></body>""",
    # A manual with code and a table.
    """<body><header><a href="/">pumpctl</a><form role="search"><label>Search the manual</label><input></form></header><div class="layout"><aside class="sidebar"><ul><li>
<a href="/1">Install</a></li><li><a href="/2">Configure</a></li><li><a href="/3">Run it as a service on every boot</a></li></ul></aside><main data-main="yes"><h1>Configure</h1>
<p>Settings live in one file. The program reads it when it starts.</p><pre>rate = 5\nunit = "litres"</pre><table><tr><th>Name</th><th>Meaning</th></tr><tr><td>rate</td><td>How much
to pump in a second.</td></tr><tr><td>unit</td><td>What the rate counts.</td></tr></table><h2>Reload</h2><p>Send the process a signal, and see <a href="/3">the next page</a>.</p>
<div class="pager" data-main="no"><a href="/1">Previous</a> <a href="/3">Next</a></div></main></div><footer>Released under a free licence.</footer></body>""",
    # An article in plain div elements, between a list of links and an imprint.
    """<body><div><ul><li><a href="/">Home</a></li><li><a href="/v">Villages</a></li><li><a href="/h">History</a></li></ul></div><div data-main="yes"><h1>How the mill got its name
</h1><p>An old tale says that a miller once lost a bet with the wind.</p><p>He had to stand outside for three nights, and the village has called the mill his shame ever since.</p>
<p>Records tell another story.</p><blockquote><p>The mill was sold to one Peter Shame in 1702.</p></blockquote></div><div><p><a href="/i">Imprint</a> | <a href="/p">Privacy</a>
</p></div></body>""",
    # An advert in front of the article, and nothing after its end.
    """<html><body><nav><ul><li><a href="/x">one</a></li><li><a href="/y">two</a></li><li><a href="/z">three</a></li></ul></nav><div class="ad">The best shoes are made by hand. Come and see
us.</div><article data-main="yes"><h1>Letters from the coast</h1><p>We arrived late, and the harbour was dark.</p><p>Next day the sun came out. The boats left early.</p><p>Only gulls
stayed.</p><p>Fine</p>""",
    # Only a form: no main text.
    """<body><header><h1>Members' area</h1></header><main><form action="/login"><h2>Sign in</h2><p>Enter your name and your password to go on.</p><label>Name</label><input><label>Password
</label><input></form><p><a href="/lost">Forgot your password?</a></p></main><footer><p>Questions? Write to us at any time, we are happy to help.</p></footer></body>""",
    # A whole page wrapped in a form, with a subscription box and related links inside the story.
    """<body><form id="aspnetForm"><div class="masthead"><a href="/">Valley Courier</a></div><div class="story" data-main="yes"><h1>School bus gets a new route</h1><p>From Monday the bus
also stops at the old dairy.</p><figure><img src=b.jpg><figcaption>The bus at its new stop.</figcaption></figure><div class="newsletter-signup" data-main="no"><h4>Never miss a story</h4>
<p>Sign up and get our letter every morning.</p></div><p>Parents had asked for the stop for years. The council agreed in spring.</p><div class="related" data-main="no"><h4>Read more</h4><ul>
<li><a href="/1">Bus driver retires after forty years</a></li><li><a href="/2">Dairy to become flats</a></li></ul></div><p>The ride takes four minutes longer.</p></div><div class="promo">
<p>Subscribe for a month and pay half.</p></div><div class="bottom"><p>&copy; Valley Courier</p></div></form></body>""",
    # A recipe whose steps are a list.
    """<body><div class="topbar"><a href="/l">Log in</a> <a href="/c">Basket</a></div><section class="main-content" data-main="yes"><h1>Lentil soup</h1><p>Serves four.</p><h2>You need</h2><ul>
<li>two onions</li><li>a cup of red lentils</li><li>stock</li></ul><h2>Steps</h2><ol><li>Chop the onions and fry them until they are soft.</li><li>Add lentils and stock, and cook for twenty
minutes.</li></ol></section><section class="recommended"><h2>You may also like</h2><p>Pea soup with mint is just as quick and even cheaper.</p></section><section class="discussion">
<h2>Discussion</h2><ul><li><p>I add a spoon of vinegar at the end, which makes all the difference.</p></li><li><p>Too thick for me.</p></li></ul></section></body>""",
    # Long paragraphs, a side column in the same container and a poll.
    """<body><div class="page"><div class="header"><p>Notes on Moss</p></div><div class="col1" data-main="yes"><h1>Moss on roofs</h1><p>Moss holds water and keeps a roof damp, yet it does less harm
than most people think. Tiles that were fired hard enough last a century under it. Softer ones crumble sooner, with or without any growth on them.</p><p>If you want to remove it, wait for
a dry week, brush it off downwards and never use a pressure washer. The jet lifts the tiles, drives water under them and takes off their surface, which is what moss likes best.</p></div>
<div class="side"><div class="poll"><p>Do you have moss on your roof? Vote now and see what others say.</p></div><div class="sponsored"><p>Roof repairs at fair prices, all over the county.
Call today for a free visit.</p></div></div></div><div class="legal"><p>No part of this site may be copied.</p></div></body>""",
    # A poem: main text without a full stop, below an advert with one.
    """<body><nav><ul><li><a href="/p">Poems</a></li><li><a href="/a">Authors</a></li></ul></nav><div class="ad">Printed on paper that lasts. Ask your bookshop.</div><article data-main="yes">
<h1>Low tide</h1><p>a boat on its side</p><p>ropes gone green</p><p>nobody calls</p></article><footer>&copy; Small Verse. Write to us.</footer></body>""",
    # One word over and over, as in junk pages, is still the article.
    """<body><nav><ul><li><a href="/1">one</a></li><li><a href="/2">two</a></li></ul></nav><div class="ad">A good lamp saves your eyes.</div><article data-main="yes"><h1>test test test test test
test</h1><p>test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test
test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test test</p></article>
<footer>&copy; lamp.example</footer></body>""",
    # A note of two words.
    """<body><nav><ul><li><a href="/1">Notes</a></li><li><a href="/2">Tags</a></li></ul></nav><article data-main="yes"><h1>part 7</h1><p>part 7</p></article><footer>&copy; notes.example
&middot; Made by hand, one page a day.</footer></body>""",
    # Comments within the story's own element, and a figure whose caption belongs to the story.
    """<body><header><a href="/">Hill Post</a></header><article><h1 data-main="yes">Goats clear the slope</h1><figure data-main="yes"><img src=g.jpg><figcaption>Two of the goats at work.</figcaption></figure>
<p data-main="yes">Forty goats have eaten the brambles below the castle.</p><p data-main="yes">They stay until autumn.</p><div class="comments-area"><h3>Comments</h3><ol><li><p>My daughter loves them, we
walk up there every evening to watch.</p></li><li><p>And who pays for the fence? Nobody asked us, as usual.</p></li></ol><p>Write a comment</p></div></article><footer><p>Hill Post, since 1950.</p></footer></body>""",
    # Discussion below an answer, in a container of its own within the main element.
    """<body><div class="navbar"><a href="/">Start</a></div><main><div class="article-body" data-main="yes"><h1>Can I freeze yoghurt?</h1><p>Yes. Stir it well after it thaws</p><table><tr><th>Kind</th><th>Keeps
for</th></tr><tr><td>plain</td><td>two months</td></tr><tr><td>with fruit</td><td>one month</td></tr></table><pre>stir --well yoghurt</pre></div><section class="comment-list"><div><p>Mine turned to grains, what did I
do wrong?</p></div><div><p>Use the fat kind, it works much better than the light one.</p></div></section></main><div class="footer-links"><a href="/t">Terms</a></div></body>""",
    # An article element that also holds a side note, share links and a thread of comments.
    """<body><nav><a href="/">Garden Week</a></nav><article class="post"><h1 data-main="yes">Prune the plum now</h1><p data-main="yes">Plums bleed if you cut them in winter. Wait for the first warm
days.</p><div class="share-buttons"><a href="/m">Mail</a> <a href="/p">Print</a></div><p data-main="yes">Take out what grows inwards, and stop there.</p><aside><p>Our shop has the saw for it. Ask for
the blue one.</p></aside><div id="disqus_thread"><p>Great advice! I waited too long last year and lost half the tree.</p><p>Is it the same with cherries?</p></div></article><footer>&copy; Garden Week
</footer></body>""",
    # Replies with long texts below a very short article, all in one element.
    """<body><header><p>Bike Corner</p></header><article><p data-main="yes">The old track is open again</p><section class="replies"><div class="reply"><p>Finally! I rode it this morning from end to end, and
apart from two puddles the surface is perfect.</p></div><div class="reply"><p>Mind the gate at the farm, it is shut after eight and there is no way round it for a long stretch.</p></div></section>
<ul class="tags"><li><a href="/t">track</a></li><li><a href="/o">open</a></li></ul></article><div class="footer">Bike Corner</div></body>""",
    # A notice and a table of related links inside the article.
    """<body><header><nav><ul><li><a href="/">Home</a></li></ul></nav></header><article><div class="notice"><p>This page is older than two years. Some of it may be wrong.</p></div><h1 data-main="yes">Bus fares
</h1><p data-main="yes">A ride costs two coins. Children pay one.</p><div class="related-posts"><h3>See also</h3><ul><li><a href="/t">Timetable</a></li><li><a href="/l">Lost property</a></li></ul></div><div
class="comment-form"><form><p>Tell us what you think about the fares.</p></form></div></article><footer><p>Town hall, open from nine to noon.</p></footer></body>""",
    # A page that only asks for an address: no main text.
    """<body><header><h1>Join the choir</h1><nav><a href="/">Home</a></nav></header><main><form action="/join"><h2>Put me on the list</h2><p>Fill in both fields and press the key below.</p><label>Your name
</label><input><label>Your voice</label><input></form><p><a href="/faq">Questions and answers</a></p></main><footer><p>The choir meets on Thursdays.</p></footer></body>""",
    # A reference page with terms, code and a table.
    """<body><div class="header"><a href="/">libtide</a></div><div class="sidenav"><ul><li><a href="/a">Start</a></li><li><a href="/b">Tables of the tide</a></li></ul></div><div class="main" data-main="yes"><h1>read_tide
</h1><pre>read_tide(port, day)</pre><p>Returns the height of the water for every hour.</p><dl><dt>port</dt><dd>the name of a harbour</dd><dt>day</dt><dd>a date</dd></dl><table><tr><th>Code</th><th>Fault</th></tr>
<tr><td>1</td><td>no such port</td></tr></table><p>See <a href="/b">the tables</a> for all ports.</p></div><div class="footer">Version 3 of the manual.</div></body>""",
    # Another page laid out with a table: links on the left, news on the right.
    """<body><table width=100%><tr><td><a href=i.htm>Index</a> <a href=n.htm>News</a> <a href=p.htm>Pictures</a></td></tr><tr><td data-main="yes"><h1>New boiler for engine 9</h1><p>The boiler came by road on Friday. Six
men and a crane set it on the frame.</p><p>Steam tests begin in June.</p></td><td><a href=s.htm>Shop</a><br><a href=t.htm>Tickets</a></td></tr></table><p><a href=mail.htm>Send us a mail</a></p></body>""",
    # A diary in div elements with lists in its entries.
    """<body><div id="top"><p>Two wheels, one tent</p></div><div class="navigation"><a href="/r">Route</a> <a href="/g">Gear</a></div><div class="entry" data-main="yes"><h2>Day twelve</h2><p>Rain until noon, then a long climb.</p>
<ul><li>62 km</li><li>900 m up</li><li>one flat tyre</li></ul><p>I slept in a barn.</p></div><div class="comments"><h3>Two comments</h3><p>Greetings from home, we read every word you write!</p><p>Which tyres are
those?</p></div><div class="widget"><h3>About</h3><p>I ride from coast to coast and write it down here.</p></div></body>""",
]
