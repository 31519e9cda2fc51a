"""First names by gender, in the languages whose titles are known too.

Names that are ordinary words as well, such as Mark, Rose or Will, and names of
either gender, such as Andrea or Kim, are left out: they count as names only
after a title.
"""

WOMEN = """
Aaliyah Abigail Adriana Agnes Alejandra Alexandra Alice Alicia Amanda Amelia Amélie Amy Ana Anastasia Angela Angelika Anja Anna Anne
Annette Antonia Ashley Astrid Audrey Aurélie Barbara Beatriz Betty Birgit Brenda Brigitte Camille Carla Carmen Carolina Caroline Catherine
Cécile Céline Charlotte Chloé Christina Christine Claire Clara Claudia Cristina Cynthia Daniela Deborah Delphine Denise Diana Donna Dorothy
Élodie Elena Elisabeth Elizabeth Ella Emily Emma Esther Eva Fatima Fernanda Florence Françoise Gabriela Gisela Gloria Guadalupe Hannah Heather
Heike Helen Helena Helga Hélène Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana Janet Jennifer Jessica Joanna Johanna Josefina Juana Judith Julia
Julie Karen Karin Katharina Katherine Kathleen Katja Kimberly Laura Lena Leonie Leticia Linda Lisa Lucía Luisa Manuela Margaret Margarita
María Maria Marie Marion Marta Martha Martina Mary Megan Melanie Melissa Michelle Miriam Mónica Monica Monika Monique Nancy Natalia Nathalie
Nicole Nina Olga Olivia Pamela Patricia Paula Petra Pilar Rachel Raquel Rebecca Renate Rocío Rosa Ruth Sabine Sabrina Samantha Sandra Sara Sarah
Shirley Silvia Sofía Sofia Sonia Sophia Sophie Stefanie Stephanie Susan Susana Susanne Sylvie Tatiana Teresa Theresa Ursula Valentina Valérie
Vanessa Verónica Veronica Victoria Virginia Virginie Yolanda Yvonne
Алина Алла Анастасия Анна Валентина Вероника Виктория Галина Дарья Екатерина Елена Елизавета Ирина Ксения Лариса Людмила Марина Мария
Наталья Нина Оксана Ольга Полина Светлана София Татьяна Юлия
""".split()

MEN = """
Aaron Adam Adrian Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfredo Ali Álvaro Andreas Andrés Andrew Anthony Antoine Antonio Armando
Arthur Arturo Benjamin Bernd Bernhard Brandon Brian Bruno Carlos Cédric Charles Christian Christoph Christopher Daniel David Dennis Didier Diego Dieter
Dirk Donald Douglas Eduardo Edward Emilio Enrique Eric Erik Ernesto Étienne Eugene Felipe Felix Fernando Florian Francisco François Frédéric Friedrich
Gabriel Gary George Gerald Gerardo Gérard Gerhard Gilles Gregory Guillaume Guillermo Günter Gustavo Hans Harald Harold Heinrich Heinz Helmut Henri Henry
Hugo Ignacio Ivan Jacob Jacques Jaime James Jason Javier Jeffrey Jens Jeremy Jerry Jesús Joachim João Johannes John Jonathan Jorge José Jose Joseph Joshua
Juan Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Kurt Larry Laurent Lawrence Leonardo Louis Luc Lucas Luis Lukas Lutz Manuel Marc Marcel Marco Marcos
Mario Markus Martin Mateo Matthew Matthias Mauricio Maximilian Michael Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas Norbert Olaf Oliver Olivier
Oscar Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer Ralf Ramón Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo
Roger Roland Rolf Ronald Rubén Rüdiger Ryan Samuel Santiago Scott Sébastien Sergio Stefan Stephan Stephen Steven Sven Terry Thierry Thomas Timothy Tobias Torsten
Tyler Ulrich Uwe Vicente Vincent Walter Werner William Wolfgang Xavier Yves Zachary
Александр Алексей Анатолий Андрей Антон Борис Вадим Василий Виктор Виталий Владимир Дмитрий Евгений Иван Игорь Константин Максим
Михаил Николай Олег Павел Пётр Роман Сергей Степан Юрий
""".split()
