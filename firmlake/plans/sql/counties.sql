-- Norway's official county numbers and names.
FROM (VALUES
    ('03', 'Oslo'), ('11', 'Rogaland'), ('15', 'Møre og Romsdal'), ('18', 'Nordland'),
    ('21', 'Svalbard'), ('22', 'Jan Mayen'), ('31', 'Østfold'), ('32', 'Akershus'),
    ('33', 'Buskerud'), ('34', 'Innlandet'), ('39', 'Vestfold'), ('40', 'Telemark'),
    ('42', 'Agder'), ('46', 'Vestland'), ('50', 'Trøndelag'), ('55', 'Troms'), ('56', 'Finnmark')
) counties (code, county)
