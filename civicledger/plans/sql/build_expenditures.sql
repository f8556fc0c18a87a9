-- include: _published
SELECT * FROM expenditures
