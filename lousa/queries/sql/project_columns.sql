SELECT co_entidade, no_entidade, tp_dependencia, tp_localizacao FROM schools
