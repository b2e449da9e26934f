FROM ${window_traffic}
