"""Words by which names of persons and postal addresses are recognised, in four languages."""

GIVEN_NAMES = frozenset("""
James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Mark
Donald Steven Paul Andrew Joshua Kenneth Kevin Brian George Edward Ronald Timothy Jason Jeffrey Ryan Jacob Gary
Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Frank Alexander Raymond Patrick
Jack Dennis Jerry Tyler Aaron Adam Henry Nathan Peter Kyle Simon Oliver Harry Mary Patricia Jennifer Linda
Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Emily Donna Michelle
Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Laura Cynthia Kathleen Amy Angela Shirley Anna Ruth Brenda
Pamela Nicole Katherine Samantha Christine Emma Catherine Virginia Rachel Carolyn Janet Maria Heather Diane Julie
Joyce Victoria Kelly Christina Joan Evelyn Olivia Alice Jane Hannah Sophie Charlotte Lucy Hans Klaus Jürgen Günter
Wolfgang Helmut Uwe Stefan Andreas Matthias Markus Sebastian Tobias Florian Lukas Felix Jonas Ursula Monika Petra
Sabine Renate Helga Karin Brigitte Ingrid Erika Katharina Heike Anja Jean Pierre Michel André Philippe René Louis
Alain Jacques Bernard Marcel François Nicolas Julien Antoine Luc Marie Jeanne Françoise Monique Nathalie Isabelle
Sylvie Camille Claire Élodie Chloé José Antonio Juan Manuel Francisco Luis Javier Miguel Ángel Carlos Jesús Pedro
Alejandro Fernando Pablo Sergio Jorge Alberto Diego Carmen Josefa Isabel Dolores Pilar Teresa Ana Francisca Lucía
Cristina Elena Marta Rosa Mohammed Muhammad Ahmed Ali Omar Fatima Aisha Wei Li Ming Priya Raj Amit Ivan Olga Dmitri
Natalia Yuki Hiroshi
""".split())

TITLES = frozenset("mr mrs ms miss dr prof sir herr frau m mme mlle monsieur madame señor señora sr sra don doña".split())

NAME_WORDS = frozenset("""
name names dear signed sincerely regards contact author patient customer hello hi from by liebe lieber gez cher chère
nom nombre estimado estimada
""".split())

ADDRESS_WORDS = frozenset("""
address addresses live lives lived living ship deliver delivery home residence at adresse wohnt wohnhaft habite
dirección vive domicilio
""".split())

# Kinds of streets that follow the number and the name, the number, the name, or come first.
STREETS_AFTER = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Sq|Terrace|Way|Place|Pl"
STREETS_BETWEEN = "rue|avenue|boulevard|place|allée|chemin|quai|impasse|route"
STREET_ENDINGS = "straße|strasse|str\\.|weg|platz|gasse|allee|ufer|damm"
STREETS_FIRST = "Calle|Avenida|Avda\\.|Plaza|Paseo|Camino|Carrera"
