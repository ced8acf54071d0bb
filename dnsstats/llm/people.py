"""Finding people's names in texts by name lists and by context.

A name counts as found after a title, a phrase such as "my name is", a header
field or a closing formula, before a verb of saying or an address, or if one
of its words is a common given name or surname.  Scripts without capital
letters have rules of their own, since there a word's form does not show a name.
"""

from __future__ import annotations

import re

# Given names that are detected, and that replace each other, by script and gender.
LISTED = {
    "latin female": """
        Anna Maria Emma Laura Julia Sofia Clara Elena Marta Alice Claire Ingrid Lucy Sarah Emily Carmen Sophie Lena Mary
        Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Donna
        Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole
        Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Heather Diane Olivia Julie Joyce Victoria Ruth Virginia
        Lauren Kelly Christina Joan Evelyn Judith Andrea Hannah Megan Cheryl Jacqueline Martha Madison Teresa Gloria Sara Janice
        Ann Kathryn Abigail Jean Doris Isabella Amber Danielle Marilyn Charlotte Natalie Diana Brittany Theresa Kayla Alexis Lori
        Marie Mia Ava Chloe Zoe Ella Grace Lily Rose Ruby Daisy Fiona Moira Siobhan Aoife Niamh Eleanor Harriet Florence Beatrice
        Fatima Aisha Khadija Zainab Maryam Layla Leila Yasmin Amina Noor Nadia Samira Salma Hana Rania Huda Zahra Ayesha Farah
        Priya Anjali Pooja Neha Sunita Deepika Kavita Lakshmi Divya Meera Shreya Ananya Aishwarya Rekha Swati Nisha
        Mei Xiu Ying Yan Hui Jing Lan Yuki Sakura Yoko Keiko Akiko Naomi Haruka Aiko Emi Minji Jiwoo Seoyeon Linh Thuy Huong
        Amara Ngozi Chioma Adaeze Funmilayo Folake Zanele Thandiwe Nomsa Wanjiru Akinyi Abena Akosua Ama Efua Makena
        Ursula Petra Sabine Monika Claudia Birgit Heike Gabriele Renate Helga Katrin Anja Silke Greta Frieda Johanna Lotte Marlene
        Isabelle Nathalie Sylvie Valérie Céline Aurélie Émilie Élodie Camille Manon Léa Chloé Inès Amélie Hélène Françoise Monique
        Lucía María Sofía Martina Paula Valeria Ximena Guadalupe Rosario Pilar Dolores Consuelo Mercedes Beatriz Inés Isabel Rocío
        Giulia Chiara Francesca Federica Valentina Alessandra Ilaria Paola Giovanna Lucia Ana Mariana Fernanda Gabriela Juliana
        Agnieszka Katarzyna Małgorzata Ewa Zofia Magdalena Joanna Jana Lenka Zuzana Hana Tereza Ivana Jelena Milica Katalin Zsófia
        Astrid Sigrid Freja Solveig Annika Kirsten Maja Elin Linnea Saga Aino Helmi Ayşe Fatma Emine Zeynep Elif Merve Olga Irina
        Svetlana Natalia Tatiana Ekaterina Anastasia Ludmila Oksana Siti Dewi Putri Sri Wahyuni Malia Leilani""",
    "latin male": """
        Thomas Peter David Daniel Michael Robert James Carlos Miguel Pierre Louis Hans Karl Stefan Andrew John Paul Diego William
        Richard Joseph Charles Christopher Matthew Anthony Mark Donald Steven Kenneth Joshua Kevin Brian George Timothy Ronald
        Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory
        Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan
        Jeremy Walter Christian Keith Roger Terry Austin Sean Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy
        Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley Philip
        Liam Oliver Lucas Oscar Harry Charlie Simon Graham Nigel Ian Colin Duncan Hamish Declan Cormac Tom Ben Bill Will Jim Tim
        Mohammed Muhammad Mohamed Ahmed Ahmad Ali Hassan Hussein Omar Ibrahim Yusuf Khalid Tariq Bilal Karim Rashid Samir Mustafa
        Mahmoud Abdullah Hamza Imran Faisal Raj Rahul Amit Vijay Sanjay Arjun Rohan Suresh Ramesh Anil Sunil Vikram Krishna Aditya
        Wei Jun Ming Hao Lei Feng Hiroshi Takashi Kenji Haruto Satoshi Akira Yuto Daiki Minho Jihoon Minsu Minh Duc Tuan Nguyen
        Chukwuemeka Emeka Chinedu Oluwaseun Tunde Babatunde Sipho Thabo Kwame Kofi Kwabena Kipchoge Otieno Mandla Sizwe
        Jürgen Klaus Wolfgang Dieter Uwe Günter Heinz Werner Manfred Helmut Matthias Andreas Markus Lukas Felix Jonas Florian Ulrich
        Jacques Philippe François Nicolas Laurent Olivier Thierry Jérôme Sébastien Étienne Guillaume Antoine Mathieu Rémi Luc Yves
        José Luis Javier Fernando Alejandro Sergio Pablo Manuel Antonio Francisco Jorge Ricardo Eduardo Raúl Andrés Álvaro Jesús
        Giuseppe Marco Luca Matteo Lorenzo Alessandro Giovanni Francesco Paolo Roberto João Pedro Tiago Rafael Gustavo Thiago Rui
        Piotr Krzysztof Andrzej Tomasz Paweł Michał Wojciech Jakub Jan Jiří Petr Tomáš Pavel Milan Zoran Dragan Goran László István
        Lars Erik Nils Sven Bjørn Olav Magnus Anders Mikkel Søren Henrik Juhani Mikko Mehmet Murat Emre Burak Kemal Ivan Sergei
        Dmitri Vladimir Alexei Nikolai Boris Igor Oleg Yuri Budi Agus Bambang Joko Keanu Kimo""",
    "cyrillic female": """
        Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Галина Валентина Нина Дарья
        Ксения Марина Евгения Виктория Полина Алина Александра Софья София Лариса Тамара Зинаида Оксана Наталия Олена Ірина
        Тетяна Катерина Юлія Марія Ганна Милица Јелена Ивана Драгана""",
    "cyrillic male": """
        Иван Пётр Алексей Дмитрий Сергей Николай Михаил Андрей Александр Владимир Евгений Павел Виктор Юрий Олег Игорь Максим
        Антон Артём Илья Кирилл Роман Константин Борис Григорий Василий Анатолий Валерий Вячеслав Станислав Денис Егор Никита
        Тимофей Фёдор Степан Пётро Петро Микола Олександр Сергій Андрій Тарас Богдан Георги Димитър Милош Никола Горан""",
    "greek female": "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Κωνσταντίνα Παρασκευή Ιωάννα Χριστίνα Άννα",
    "greek male": "Γιώργος Γεώργιος Δημήτρης Κώστας Κωνσταντίνος Ιωάννης Γιάννης Νίκος Νικόλαος Χρήστος Παναγιώτης Βασίλης Αθανάσιος",
    "arabic female": "فاطمة عائشة مريم زينب خديجة ليلى سارة ياسمين أمينة سلمى رانيا هدى سميرة نادية",
    "arabic male": "محمد أحمد حسين حسن عمر إبراهيم يوسف خالد مصطفى محمود عبدالله طارق كريم سعيد",
    "hebrew female": "שרה רחל לאה מרים רבקה תמר יעל מיכל אסתר חנה רות שירה",
    "hebrew male": "דוד משה יוסף אברהם יצחק יעקב דניאל מיכאל שמואל אליהו יונתן עומר",
    "devanagari female": "प्रिया अंजलि पूजा नेहा सुनीता दीपिका कविता लक्ष्मी दिव्या मीरा श्रेया अनन्या",
    "devanagari male": "राहुल अमित विजय संजय अर्जुन रोहन सुरेश रमेश अनिल सुनील विक्रम आदित्य",
}
GIVEN_NAMES: dict[str, list[str]] = {}
GIVEN: dict[str, str] = {}
for _group, _names in LISTED.items():  # a name listed twice stays where it came first
    GIVEN_NAMES[_group] = [name for name in dict.fromkeys(_names.split()) if name not in GIVEN]
    GIVEN.update(dict.fromkeys(GIVEN_NAMES[_group], _group))

# Given names that are also words or places; alone they say nothing.
ALSO_WORDS = set(
    "Grace Rose Ruby Daisy Lily Amber Joyce Mark Jack Frank Will Bill Austin Jordan Virginia Victoria Florence Charlotte Madison "
    "Christian Mason Logan Saga Pilar Rosario Dolores Mercedes Consuelo Jean Scott Wayne Bruce Tyler Jan Jun Lei Wei Hao Ming Feng "
    "Mei Lan Hui Yan Ying Jing Xiu Ama Ava Ella Sri Raj Duc Luc Rui Gloria Milan Ali Noor Jesús Ann Tim Ben Joe Roy Inès".split()
)
SURNAMES = set(
    """Smith Johnson Williams Brown Jones Garcia Miller Davis Rodriguez Martinez Hernandez Lopez Gonzalez Wilson Anderson Taylor
    Moore Jackson Martin Lee Perez Thompson White Harris Sanchez Clark Ramirez Lewis Robinson Walker Young Allen King Wright Torres
    Nguyen Hill Flores Green Adams Nelson Baker Hall Rivera Campbell Mitchell Carter Roberts Gomez Phillips Evans Turner Diaz Parker
    Cruz Edwards Collins Reyes Stewart Morris Morales Murphy Cook Rogers Gutierrez Ortiz Morgan Cooper Peterson Bailey Reed Kelly
    Howard Ramos Kim Cox Ward Richardson Watson Brooks Chavez Wood Bennett Gray Mendoza Ruiz Hughes Price Alvarez Castillo Sanders
    Patel Myers Ross Foster Khan Singh Kumar Sharma Gupta Shah Ahmed Hussain Begum Chen Wang Li Zhang Liu Yang Huang Zhao Wu Zhou Tran
    Pham Park Choi Tanaka Suzuki Sato Watanabe Yamamoto Nakamura Kobayashi Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker
    Schulz Hoffmann Bauer Koch Richter Klein Wolf Schröder Neumann Schwarz Zimmermann Dubois Durand Leroy Moreau Laurent Lefebvre
    Roux Fournier Girard Bonnet Rossi Russo Ferrari Esposito Bianchi Romano Colombo Ricci Silva Santos Oliveira Souza Pereira Costa
    García Rodríguez Martínez Hernández López González Pérez Sánchez Ramírez Gómez Díaz Jiménez Muñoz Álvarez Fernández Moreno
    Kowalski Nowak Wiśniewski Novák Svoboda Horvat Nagy Kovács Popescu Ivanov Petrov Sidorov Kuznetsov Hansen Johansen Olsen Larsen
    Andersson Johansson Karlsson Nilsson Jensen Nielsen Korhonen Virtanen Yılmaz Kaya Demir Okafor Okonkwo Adeyemi Mensah Owusu Dlamini
    Nkosi Mbeki Otieno Kamau Mwangi O'Brien O'Connor O'Neill O'Sullivan McDonald MacDonald Иванов Иванова Петров Петрова Сидоров
    Смирнов Смирнова Кузнецов Кузнецова Попов Попова Васильев Васильева Соколов Соколова Новиков Новикова Морозов Морозова Шевченко
    Παπαδόπουλος Παπαδοπούλου""".split()
)
# Capitalised words that are no part of a person's name, articles among them, and those that mark an organisation or place.
NOT_NAMES = set(
    """The A An This That These Those He She It We You They I And Or But If When While After Before Then Yesterday Today Tomorrow Later Now In On
    At For From To By With As Is Are Was Were My Our Your His Her Their Monday Tuesday Wednesday Thursday Friday Saturday Sunday
    January February March April May June July August September October November December Dear Hello Hi Sir Madam Team Customer All
    Everyone Not No Yes So Sure Sorry Happy Glad Regards Thanks Der Die Das Ein Eine Ich Wir Sie Und Als Wenn Damen Herren Le La Les Un
    Une Et Je Nous Vous El Los Las Una Y Yo В На Он Она Они И Я Мы Это Когда Ο Η Το Οι Και""".split()
)
ARTICLES = set("The A An Der Die Das Ein Eine Le La Les Un Une El Los Las Una Ο Η Το Οι".split())
BODIES = set(
    """Court University College School Bank Company Corporation Corp Inc Ltd Street Road Avenue City County Ministry Department Office
    Institute Association Committee Council Party Church Hospital Museum Times Post News Press Agency Service Services Group Union
    States Kingdom Republic York Angeles Francisco Lake River Mountain Island Airport Station Park House Support Center Centre""".split()
)
TITLES = set(
    """Mr Mrs Ms Miss Mx Dr Prof Professor Sir Lady Herr Frau Señor Señora Sr Sra Monsieur Madame Mme Mlle Signor Signora Senhor Senhora
    Pan Pani Господин Госпожа Г-н Г-жа Κύριος Κυρία""".split()
)

UPPER = "".join(re.escape(c) for c in map(chr, range(0x2000)) if c.isupper() and c.lower() != c)
LOWER = "".join(re.escape(c) for c in map(chr, range(0x2000)) if c.islower())
REST = rf"(?:['’][{UPPER}])?[{LOWER}]+(?:[{UPPER}][{LOWER}]+)?(?:-[{UPPER}{LOWER}][{LOWER}]*)*"
WORD = rf"[{UPPER}]{REST}"
LINKS = "van|von|der|den|de|del|della|di|da|dos|das|du|la|le|ter|ten|zu|bin|ibn|bint|al|el|y|e"
PART = re.compile(WORD)
# The search is fastest if a pattern starts with a set of characters, so the look back comes second.
RUN = re.compile(rf"[{UPPER}](?<!\w.){REST}(?: (?:(?:{LINKS}) |[{UPPER}]\. ?){{0,3}}{WORD})*(?!\w)")
# What stands before a name.  The last word of each phrase is looked up first.
PHRASES = """my name is|name's|call me|mein name ist|ich heiße|ich heisse|je m'appelle|je m’appelle|mon nom est|me llamo|mi nombre es
    |mi chiamo|meu nome é|me chamo|mijn naam is|ik heet|nazywam się|jag heter|меня зовут|моё имя|мене звати|με λένε|dear|liebe|lieber|cher
    |chère|querido|querida|estimado|estimada|дорогой|дорогая|уважаемый|уважаемая|signed by|written by""".replace("\n    ", "").split("|")
FIELDS = "from to cc bcc sender author name contact signed von an de para à nombre nom autor auteur от кому автор имя имя: από".split()
CLOSINGS = "regards sincerely yours truly faithfully wishes cheers thanks grüße grüßen gruß cordialement saludos atentamente saluti уважением".split()
LAST_WORDS = {p.split()[-1] for p in PHRASES} | set(FIELDS) | set(CLOSINGS) | {t.lower() for t in TITLES} | {"am", "i'm", "i’m"}
TITLED = re.compile(rf"(?<!\w)(?:{'|'.join(TITLES)})\.? \Z")
CUE = re.compile(
    rf"(?:(?<!\w)(?:{'|'.join(PHRASES)}):? |(?:^|\n)[ \t>]*(?:{'|'.join(FIELDS)}):[ \t]*[\"']?|(?:{'|'.join(CLOSINGS)})[,.!]?[ \t]*\n\s*)\Z", re.I
)
I_AM = re.compile(r"(?<!\w)(?:i am|i'm|i’m) \Z", re.I)
AFTER = re.compile(
    r" (?:said|says|told|asked|replied|wrote|writes|explained|added|was born|married|lives|sagte|schrieb|dijo|a dit|a déclaré|сказал|сказала)(?!\w)"
    r"| ?[<(][^\s<>()]+@|, (?:aged )?\d\d,| \((?:born |aged |\*)?\d"
)

# Scripts without capital letters.
UNCASED = re.compile("[֐-ۿऀ-ॿ぀-ヿ一-鿿가-힣]")
LETTERS = "[֐-ۿऀ-ॿ]+"
KNOWN_NEXT = (
    "ال\\w+|كهن|כהן|לוי|מזרחי|פרץ|ביטון|אברהם|פרידמן|शर्मा|वर्मा|सिंह|गुप्ता|कुमार|पटेल|खान|मिश्रा|यादव|जोशी"
)
PLAIN_GIVEN = "|".join(n for g, names in GIVEN_NAMES.items() if g.split()[0] in ("arabic", "hebrew", "devanagari") for n in names)
HAN, KANA, HANGUL = "[一-鿿]", "[぀-ヿ]", "[가-힣]"
FAMILY = "欧阳|司马|上官|[王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦傅方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严覃武戴莫孔向汤]"
GIVEN_HAN = "[伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平刚桂英华玉兰红建国志小文雪梅琳婷宇浩轩梓涵欣怡子豪佳俊峰鹏飞慧颖倩丹莉萍燕玲海波斌辉健鑫晨阳思琪雨]"
JAPANESE = "佐藤|鈴木|高橋|田中|伊藤|渡辺|山本|中村|小林|加藤|吉田|山田|佐々木|山口|松本|井上|木村|斎藤|清水"
PLAIN = re.compile(
    rf"(?<!\w)(?:اسمي|السيد|السيدة|الدكتور|الدكتورة|שמי|קוראים לי|מר|גברת|ד״ר|मेरा नाम|श्री|श्रीमती|डॉ\.?) ({LETTERS})(?: ({KNOWN_NEXT})(?!\w))?"
    rf"|(?<!\w)({PLAIN_GIVEN})(?![\wऀ-ॿ])(?: ({KNOWN_NEXT}|{PLAIN_GIVEN})(?![\wऀ-ॿ]))?"
    rf"|(?:我叫|我的名字是|姓名[::] ?)({HAN}{{2,4}})(?!{HAN})|((?:{FAMILY}){HAN}{{0,2}}?)(?=先生|女士|小姐|教授|医生|老师)"
    rf"|(?<!{HAN})((?:{FAMILY}){GIVEN_HAN}{{1,2}})(?=[说是在和的去与]|(?!{HAN}))"
    rf"|((?:{JAPANESE}) ?(?:{HAN}|{KANA}){{0,3}}?)(?=さん|様|氏|先生|は|が|と|、)"
    rf"|(?<!{HANGUL})([김이박최정강조윤장임한오서신권황안송류홍]{HANGUL}{{2}})(?= ?(?:씨|님|교수|선생))|이름은 ({HANGUL}{{2,4}}?)(?=입니다|이에요|예요|이고)"
)


def kind_of(name: str) -> str:
    """Listed given names keep gender and script; all other names are replaced alike."""
    return "given" if name in GIVEN else "surname"


def in_run(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The places of a person's names in a run of capitalised words."""
    run = text[start:end]
    before = text[max(0, start - 40) : start]
    last = before.rstrip(" \t\n.:,!\"'")
    last = last[max(last.rfind(" "), last.rfind("\n")) + 1 :].lower()
    if " " not in run and last not in LAST_WORDS:
        return [(start, end)] if run in GIVEN and run not in ALSO_WORDS else []
    places = [m.span() for m in PART.finditer(text, start, end)]
    words = [text[i:j] for i, j in places]
    article = words[0] in ARTICLES
    while words and words[0] in NOT_NAMES:  # "When", "Later": the sentence's first word
        words, places = words[1:], places[1:]
    titled = last in LAST_WORDS and TITLED.search(before) is not None
    cued = last in LAST_WORDS and (CUE.search(before) is not None or (len(words) > 1 and I_AM.search(before) is not None))
    told = len(words) > 1 and not article and AFTER.match(text, end) is not None
    inside = (titled or cued or told) and (titled or not BODIES.intersection(words))
    found = []
    for i, word in enumerate(words):
        if word in TITLES:
            inside = i + 1 < len(words)
        elif word in NOT_NAMES:
            inside = False
        else:
            following = words[i + 1] if i + 1 < len(words) else ""
            known = word in GIVEN and (word not in ALSO_WORDS or (following and following not in NOT_NAMES | BODIES))
            inside = inside or bool(known) or (following in SURNAMES and following not in BODIES and word not in BODIES)
            if inside:
                found.append(places[i])
    return found


def people(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind (``given`` or ``surname``) of each name; later mentions by one name included."""
    places = [place for m in RUN.finditer(text) for place in in_run(text, *m.span())]
    if UNCASED.search(text):
        places += [m.span(g) for m in PLAIN.finditer(text) for g in range(1, PLAIN.groups + 1) if m[g]]
    names = {text[i:j] for i, j in places}
    if again := sorted(n for n in names if n not in GIVEN or n in ALSO_WORDS):
        places += [m.span() for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, again))})(?!\w)", text)]
    return [(i, j, kind_of(text[i:j])) for i, j in set(places)]
