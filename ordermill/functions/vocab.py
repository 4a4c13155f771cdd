"""Word lists of the dataset generator."""

# The twelve home-country towns of generated customers.
HOME_TOWNS = [
    "Elva", "Jõgeva", "Jõhvi", "Keila", "Kärdla", "Otepää",
    "Paide", "Põlva", "Rapla", "Saue", "Tapa", "Türi",
]
HOME_COUNTRY = "Estonia"

# The twelve product category names of a generated catalogue, ids 1 to 12 in order.
CATEGORY_NAMES = [
    "Bicycles", "Cameras & optics", "Coffee & tea", "Crafts", "Headphones",
    "Kitchenware", "Lighting", "Luggage", "Musical instruments",
    "Office supplies", "Tools & hardware", "Watches",
]

FIRST_NAMES = [
    "Mari", "Jaan", "Kati", "Peeter", "Liis", "Andres", "Kadri", "Toomas", "Anu", "Mart",
    "Kristi", "Rein", "Piret", "Urmas", "Tiina", "Margus", "Helen", "Priit", "Eve", "Tõnu",
    "Ülle", "Jüri", "Merike", "Siim", "Aino", "Lauri", "Maris", "Indrek", "Kaja", "Ott",
    "Laura", "Martin", "Emma", "Oskar", "Sofia", "Lukas", "Hanna", "Jonas", "Mia", "Elias",
]
LAST_NAMES = [
    "Tamm", "Saar", "Sepp", "Mägi", "Kask", "Kukk", "Rebane", "Ilves", "Pärn", "Koppel",
    "Lepik", "Kuusk", "Karu", "Lõhmus", "Mets", "Vaher", "Põder", "Raud", "Org", "Kivi",
    "Luik", "Aas", "Järv", "Tamme", "Kallas", "Nurk", "Laur", "Otsa", "Väli", "Rand",
    "Smith", "Müller", "Johansson", "Virtanen", "Nowak", "Kowalski", "Berg", "Lind", "Holm", "Dahl",
]
EMAIL_DOMAINS = [
    "example.com", "example.net", "example.org", "mail.example", "post.example",
    "shop.example", "inbox.example", "web.example",
]

# Countries other than the home country, each with towns of its own.
ABROAD = [
    ("Latvia", ["Riga", "Daugavpils", "Liepāja", "Jelgava"]),
    ("Lithuania", ["Vilnius", "Kaunas", "Klaipėda", "Šiauliai"]),
    ("Finland", ["Helsinki", "Espoo", "Tampere", "Turku"]),
    ("Sweden", ["Stockholm", "Göteborg", "Malmö", "Uppsala"]),
    ("Germany", ["Berlin", "München", "Köln", "Düsseldorf"]),
    ("Poland", ["Warszawa", "Kraków", "Łódź", "Gdańsk"]),
    ("Norway", ["Oslo", "Bergen", "Trondheim", "Tromsø"]),
    ("Denmark", ["København", "Aarhus", "Odense", "Aalborg"]),
]
ABROAD_PLACES = [(country, town) for country, towns in ABROAD for town in towns]

PRODUCT_ADJECTIVES = [
    "Small", "Large", "Modern", "Classic", "Handmade", "Sleek", "Rustic", "Compact",
    "Ergonomic", "Practical", "Elegant", "Sturdy",
]
PRODUCT_MATERIALS = [
    "Wooden", "Steel", "Cotton", "Granite", "Plastic", "Bamboo", "Leather", "Glass",
    "Wool", "Linen",
]
PRODUCT_NOUNS = [
    "Lamp", "Chair", "Kettle", "Scarf", "Mug", "Shelf", "Clock", "Vase", "Table", "Bag",
    "Towel", "Gloves", "Keyboard", "Shoes", "Ball", "Bottle",
]
