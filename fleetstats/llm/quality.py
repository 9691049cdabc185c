"""Line-first quality rules: drop bad lines, then documents that lose too much text.

Every line is judged by its own punctuation, by navigation wording and by
boilerplate wording. Failing lines are removed. A document is kept when it
passes two checks of the whole text (length and repetition) and the removed
lines held no more than ``max_lost_percent`` of its characters. Everything is
computed within the row by SQL functions, so no data moves between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import bind, count_of, has_word, spaced_words, where_computed

SYMBOLS = "#*$%&|<>"
# Marks that are rare in prose and frequent in tables, code, shouting and broken markup.
NOISE_MARKS = SYMBOLS + r"!~^=_{}\[\]\\"

# What a short line says that only leads elsewhere, in English, German, French and Spanish.
NAVIGATION_WORDS = [
    r"home|menu|search|share|print|next|previous|read more|back to top|skip to (main )?content"
    r"|log ?in|sign ?(in|up)|contact( us)?|about( us)?|site ?map",
    r"startseite|menü|suchen?|teilen|drucken|weiter|zurück|mehr lesen|weiterlesen|nach oben|zum inhalt( springen)?"
    r"|anmelden|einloggen|registrieren|kontakt|über uns|impressum",
    r"accueil|rechercher?|partager|imprimer|suivant|précédent|lire la suite|en savoir plus|haut de page|aller au contenu"
    r"|connexion|se connecter|s['’]inscrire|contactez-nous|à propos|plan du site",
    r"inicio|menú|buscar|compartir|imprimir|siguiente|anterior|leer más|volver arriba|(ir|saltar) al contenido"
    r"|iniciar sesión|registrarse|contacto|acerca de|sobre nosotros|mapa del sitio",
]
NAVIGATION = rf"(?iu)^\W*({'|'.join(NAVIGATION_WORDS)})(\s*[|>»›•·/].*|\W*)$"
# What a short line of legal or technical notices holds, in the same languages.
BOILERPLATE_WORDS = [
    r"all rights reserved|terms of (use|service)|privacy policy|we use cookies|accept (all )?cookies"
    r"|enable javascript|subscribe to our newsletter|(released|licensed) under (the|cc|a)\b",
    r"alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|wir verwenden cookies|cookies akzeptieren"
    r"|javascript aktivieren|newsletter abonnieren|(veröffentlicht|lizenziert) unter (der|einer|cc)\b",
    r"tous droits réservés|conditions d['’]utilisation|politique de confidentialité|nous utilisons des cookies"
    r"|accepter (tous )?les cookies|activer javascript|abonnez-vous à notre newsletter|(publié|distribué)e? sous (la |une )?licence",
    r"todos los derechos reservados|(condiciones|términos) de uso|política de privacidad|(usamos|utilizamos) cookies"
    r"|aceptar (todas las )?cookies|(active|habilite) javascript|suscríbase a nuestro boletín|(publicad|distribuid)[oa] bajo (la |una )?licencia",
]
BOILERPLATE = rf"(?iu){'|'.join(BOILERPLATE_WORDS)}"
SHORT_LINE = 200
# Words in the windows whose repetition is measured.
REPEAT_WINDOW = 3


def line_fails(line: Column, max_marks_percent: int = 5) -> Column:
    """True when a line breaks the punctuation, the navigation or the boilerplate rule."""
    marks = count_of(line, NOISE_MARKS)
    short = F.char_length(line) <= SHORT_LINE
    return ((marks >= 3) & (marks * 100 > F.char_length(line) * max_marks_percent)) | (
        short & (line.rlike(NAVIGATION) | line.rlike(BOILERPLATE))
    )


def repeats_a_window(words: Column, width: int) -> Column:
    """True when some window of ``width`` words occurs twice; rarely true without one, at the end of a text."""
    size = F.size(words)
    windows = F.arrays_zip(words, *[F.slice(words, k + 1, size) for k in range(1, width)]).cast("array<string>")
    return F.size(F.array_distinct(windows)) < size


def with_repeated_words(rows: DataFrame, words_col: str, width: int, out_col: str) -> DataFrame:
    """Adds the number of words that lie in a window of ``width`` words found more than once in the text.

    Most texts repeat none, which a cheap test settles. For the others, windows are
    hashed to 64 bits whose low bits give way to the position, so that sorting plain
    numbers brings equal windows together. A wrong count is expected once in about a
    million texts of 20,000 words.
    """
    words, keys = F.col(words_col), F.col("_keys")
    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.char_length(F.bin(F.size(words))))

    def key(i: Column) -> Column:
        window = F.xxhash64(*[F.get(words, i + k) for k in range(width)])
        return window.bitwiseAND(-F.col("_mask") - 1) + i

    marked = rows.select("*", (room - 1).alias("_mask"), repeats_a_window(words, width).alias("_any"))
    order = marked.select(
        "*",
        F.when(
            F.col("_any") & (F.size(words) > width),
            F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - width), key)),
        ).alias("_keys"),
    )

    def repeated(key: Column, k: Column) -> Column:
        # equal keys differ in the position bits alone
        low = F.col("_mask")
        return ((F.get(keys, k - 1).bitwiseXOR(key)) <= low) & ((F.get(keys, k - 1).bitwiseXOR(key)) >= 0) | (
            ((F.get(keys, k + 1).bitwiseXOR(key)) <= low) & ((F.get(keys, k + 1).bitwiseXOR(key)) >= 0)
        )

    found = order.select(
        "*", F.sort_array(F.transform(F.filter(keys, repeated), lambda x: x.bitwiseAND(F.col("_mask")))).alias("_at")
    )
    at = F.col("_at")
    new = F.transform(at, lambda x, k: F.least(F.lit(width), x - F.coalesce(F.get(at, k - 1), F.lit(-width))))
    total = F.aggregate(new, F.lit(0).cast("long"), lambda n, x: n + x)
    return found.select("*", F.coalesce(total, F.lit(0)).cast("long").alias(out_col)).drop("_any", "_mask", "_keys", "_at")


def judge(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_lost_percent: int = 30,
) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` beside its measures and verdict in struct ``quality``.

    ``quality`` holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and clean_text (the text without failing lines). A NULL text
    counts as empty and fails; repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.struct("*").alias("row"), text.alias("text"), spaced_words(text).alias("words"), F.split(text, "\n").alias("lines")
    )
    measured = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        bind(F.filter("lines", has_word), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        "words",
        F.char_length("text").alias("chars"),
        F.array_join(F.filter("lines", lambda x: ~line_fails(x)), "\n").alias("clean_text"),
    )
    measured = with_repeated_words(measured, "words", REPEAT_WINDOW, "n_repeat_words")
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent
    )
    lost = (F.col("chars") - F.char_length("clean_text")) * 100 > F.col("chars") * max_lost_percent
    return measured.select(
        "row",
        F.struct(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & ~lost).alias("kept"),
            "clean_text",
        ).alias("quality"),
    )


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``."""
    judged = where_computed(judge(docs, text_col), F.col("quality.kept"))
    return judged.select(F.col("row").withField(text_col, F.col("quality.clean_text")).alias("row")).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    judged = judge(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return judged.select("row.doc_id", "quality.*").drop("clean_text")
