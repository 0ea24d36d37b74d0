"""Seed lexicon of insults, threats and profanity, with exceptions for harmless uses.

It covers English, German, French and Spanish. All terms are matched in every text, so a word that
is harmless in one of these languages, such as the French `con`, is listed only within phrases.
"""

from pixelmill.llm.lexicon import Lexicon

# At weight 6, one match in a short comment is enough for a score of 0.8.
_ENGLISH = {
    12.0: """
        kill yourself, go die, hope you die, i will kill you, deserve to die, burn in hell,
        fuck you, fuck off, motherfuck*, piece of shit, son of a bitch, subhuman*, waste of oxygen
        """,
    6.0: """
        arsehole*, asshole*, bastard, bastards, bitch, bitches, cretin*, cunt, cunts, dickhead*,
        dimwit*, douchebag*, dumbass*, fuck*, halfwit*, idiot, idiotic, idiots, imbecile*, jackass*,
        loser, losers, lowlife*, moron, moronic, morons, nitwit*, scum, scumbag*, shithead*, slut,
        sluts, twat, wanker*, whore, whores, go to hell, nobody likes you
        """,
    3.0: """
        brainless, bullshit, clown, clowns, creep, disgusting, dumb, filth, freak, garbage, jerk,
        pathetic, shit, shitty, shut up, stupid, trash, ugly, useless, vermin, worthless
        """,
}
_GERMAN = {
    12.0: """
        bring dich um, ich bring dich um, ich bringe dich um, geh sterben, verrecke, fick dich,
        verpiss dich, hurensohn*, missgeburt*, untermensch*, stück scheiße, stück dreck
        """,
    6.0: """
        abschaum, arschloch, arschlöcher, blödmann, deppen, drecksau, dreckskerl*, dummkopf,
        dummköpfe, fotze*, idioten, idiotin, mistkerl*, miststück*, schlampe, schwachkopf,
        schwachköpfe, trottel*, versager*, vollidiot*, vollpfosten, wichser*, halt die fresse,
        halts maul, halt dein maul, fahr zur hölle
        """,
    3.0: """
        arsch, bescheuert*, blöd*, dämlich*, dreck, dumm, dumme, dummer, ekelhaft*, erbärmlich*,
        gesindel, hässlich*, hirnlos*, nutzlos*, scheiße, scheisse, wertlos*, widerlich*,
        halt die klappe
        """,
}
_FRENCH = {
    12.0: """
        va crever, va mourir, je vais te tuer, tue toi, va te faire foutre, fils de pute,
        nique ta mere, sous merde, enculé*
        """,
    6.0: """
        abruti*, batard, batards, connard*, connasse*, couillon*, enfoiré*, idiote, idiotes, pute,
        salaud*, salopard*, salope, salopes, gros con, pauvre con, sale con, ta gueule, va au diable
        """,
    3.0: """
        bouffon*, débile*, degueulasse*, dégoûtant*, merde, minable*, ordure, pathetique*,
        pitoyable*, putain, racaille*, stupide*, vermine, tais toi
        """,
}
_SPANISH = {
    12.0: """
        matate, muerete, ojala te mueras, te voy a matar, hijo de puta, hija de puta, jodete,
        que te jodan, vete a la mierda, pedazo de mierda
        """,
    6.0: """
        cabron*, escoria, gilipollas, idiota*, imbecil, malnacid*, malparid*, pendej*, perdedor,
        perdedores, puta, putas, subnormal, vete al infierno
        """,
    3.0: """
        asqueros*, basura, estupida*, estupido*, fracasado, inútil, inútiles, joder, mierda,
        patetic*, payaso, tarado*, tonta, tonto, tontos, cállate
        """,
}

_EXCEPTIONS = """
    bastard sword, bastard file, circus clown, circus clowns, class clown, clown fish, rodeo clown,
    scope creep, feature creep, dumb terminal, dumb luck, dumb waiter, freak accident, freak storm,
    garbage collect*, garbage truck*, garbage bag*, garbage can, garbage disposal, idiot proof,
    idiot light, jerk chicken, knee jerk, clean and jerk, winners and losers, loser pays,
    pond scum, soap scum, scum layer, keep it simple stupid, trash can, trash cans, trash bag*,
    trash bin*, trash collection, trash folder, take out the trash, empty the trash, ugly duckling,
    vermin control, shut up shop,
    dumm gelaufen, dummer zufall, hässliche entlein, hässliches entlein,
    bouffon du roi, chien batard, pain batard,
    bolsa de basura, camion de la basura, comida basura, correo basura, cubo de basura,
    cubo de la basura, sacar la basura, escoria volcanica, ganadores y perdedores, ha fracasado,
    han fracasado, payaso de circo, subnormal number*
    """


def _phrases(comma_separated: str) -> list[str]:
    return [phrase.strip() for phrase in comma_separated.split(",")]


SEED_LEXICON = Lexicon(
    {
        term: weight
        for language in (_ENGLISH, _GERMAN, _FRENCH, _SPANISH)
        for weight, terms in language.items()
        for term in _phrases(terms)
    },
    tuple(_phrases(_EXCEPTIONS)),
)
