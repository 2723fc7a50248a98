"""A small labelled table of invented addresses: what to block and what to allow.

Hosts are made up from words that are typical of each class, below the reserved name
``example``. Pass a table of your own to ``url_filter.fit_url_model`` to judge by other standards.
"""

BLOCK = """
http://casino-royal.example/play
https://www.online-casino.example/en/slots
http://mega-casino-bonus.example/en/12
https://m.casinoking.example/de/jackpot.html
http://blog.best-bets.example/en/41
https://betsnow.example/odds
http://www.sport-bets.example/fr/77?ref=x
https://free-poker.example/en/8
http://poker-bonus.example/sign-up
https://m.lucky-slots.example/es/19
http://jackpot-win.example/en/3.html
https://www.win-money.example/en/500
http://adult-video.example/en/1
https://m.adultcams.example/de/22
http://www.xxx-adult.example/watch/9
https://hot-adult-x.example/fr/5.html
http://blog.sexcams.example/en/31
https://free-porn.example/en/18
http://porn-tube.example/video/4
https://cheap-pills.example/order
http://www.pills-online.example/en/66
https://m.buy-pills.example/es/7
http://cheap-viagra.example/en/2
https://blog.cheap-meds.example/de/10
http://no-prescription-pills.example/fr/90
https://spam-links.example/en/14
http://www.link-farm.example/en/250
https://m.spamfarm.example/de/4.html
http://seo-spam.example/fr/33
https://blog.content-farm.example/en/870
http://ads-server.example/click
https://m.track-ads.example/en/6
http://www.adstracker.example/pixel/1
https://popup-ads.example/fr/12
http://click-track.example/go?to=x
https://blog.ads-network.example/en/44
http://warez-download.example/crack/7
https://www.free-warez.example/en/2
http://keygen-crack.example/en/9
https://payday-loans.example/apply
http://www.fast-loans.example/en/21
https://m.replica-watches.example/de/13
http://cheap-replica.example/shop/5
https://phish-login.example/verify
http://free-gift-cards.example/claim
"""

ALLOW = """
https://www.river-museum.example/en/12
http://library.example/catalogue/881
https://blog.garden-notes.example/en/41
http://m.weather-today.example/de/7.html
https://www.cityschool.example/en/930.html
http://thehistory.example/fr/727?page=2
https://news.example/world/2021/04
http://www.morning-post.example/en/66
https://m.theatre-guide.example/es/19
http://blog.thingstosee.example/en/126
https://university.example/physics/course/3
http://www.open-science.example/en/250
https://en.encyclopedia.example/wiki/Thorium
http://blog.bread-recipes.example/en/8
https://m.cooking.example/fr/5.html
http://www.healthservice.example/en/44
https://hospital.example/departments/heart
http://forum.bicycle-repair.example/thread/14
https://www.train-times.example/de/90
http://travel-diary.example/es/33
https://blog.mountain-walks.example/en/870
http://m.astronomy.example/en/21
https://documentation.example/python/tutorial
http://www.software-notes.example/en/6
https://parliament.example/debates/12
http://law-reports.example/en/500
https://m.localnews.example/de/4.html
http://www.football-club.example/en/22
https://blog.chess-lessons.example/en/31
http://orchestra.example/programme/9
https://www.art-gallery.example/fr/77
http://poetry.example/en/18
https://m.bird-watching.example/en/2
http://www.thenorthern.example/en/3.html
https://blog.teacher-tools.example/de/22
http://maths-exercises.example/fr/12
https://www.town-council.example/en/1
http://m.fishing-harbour.example/es/7
https://farmers-market.example/en/10
http://www.woodwork.example/en/5
https://blog.languages.example/fr/13
http://dictionary.example/en/word/other
https://www.earth-research.example/en/99
http://thereader.example/en/348
https://m.booksandletters.example/de/606
http://www.theatrium.example/en/175
https://blog.oceanstation.example/en/545
http://renovation.example/en/297
https://www.national-archive.example/es/20
http://m.cathedral.example/en/667
https://nationalradio.example/en/48
http://www.anderson-family.example/en/78
https://blog.thanet-walks.example/en/174
http://ontherails.example/fr/833
https://m.heritage.example/de/252
"""


def labelled_urls() -> list[tuple[str, int]]:
    """Pairs of address and label; 1 means block."""
    return [(url, 1) for url in BLOCK.split()] + [(url, 0) for url in ALLOW.split()]
